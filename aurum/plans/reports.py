"""Business reports over the current state of the warehouse.

Every report starts from *current* records (the latest landing version of
each id, cleaned by the gold rules) and is declared with DataFrame
operations, so Catalyst prunes columns and pushes filters into the Parquet
scans.  Facts are aggregated per join key before they are joined (payments
per policy, incidents per claim), which shrinks every shuffle to one row per
key, and money is summed as exact decimals so totals do not depend on the
order partitions are combined in.

Joins to the product catalogue broadcast it explicitly: the catalogue is a
fixed list (it does not grow with the data).  Every other join is left to the
planner (sort-merge, or broadcast when adaptive execution measures a small
side), and a join keyed by customer goes through ``skew_safe_join`` because
one fleet account holds a tenth of all payments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aurum.functions import cleaners as C
from aurum.functions.gold_rules import TRANSACTION, with_loaded_at
from aurum.operators.skew import hot_keys, rank_within, skew_safe_join
from aurum.operators.versions import current_gold, current_rows
from aurum.sources.landing import read_landing

MONEY = "decimal(38,6)"


def _dec(c: str) -> Column:
    return F.col(c).try_cast(MONEY)


def _money(total: Column) -> Column:
    """A decimal total as double (NULL stays NULL)."""
    return total.cast("double")


def _month(c: str) -> Column:
    return F.trunc(F.col(c), "month").cast("date")


def _payments_per_policy(tx: DataFrame) -> DataFrame:
    """Exact premium total of each policy (one row per PolicyNo)."""
    return (tx.where(F.col("PolicyNo").isNotNull())
            .groupBy("PolicyNo").agg(F.sum(_dec("Amount")).alias("paid")))


def _claims_per_policy(claims: DataFrame) -> DataFrame:
    """Claims and approved amount of each policy (one row per PolicyID)."""
    approved = F.when(F.col("Status") == "Approved", _dec("Amount"))
    return (claims.where(F.col("PolicyID").isNotNull())
            .groupBy("PolicyID")
            .agg(F.count(F.lit(1)).alias("n_claims"), F.sum(approved).alias("approved")))


# --------------------------------------------------------------- payments
def daily_transaction_totals(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Daily count, total and refunds of current transactions per channel."""
    tx = current_gold(spark, landing_dir, "transaction")
    return (tx.where(F.col("TransactionDate").isNotNull())
            .groupBy("TransactionDate", "Channel")
            .agg(F.count(F.lit(1)).alias("tx_count"),
                 _money(F.sum(_dec("Amount"))).alias("amount_sum"),
                 F.count(F.when(F.col("Amount") < 0, 1)).alias("refund_count")))


def monthly_premium_by_product(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Monthly gross premium, refunds and net per product, with its category."""
    tx = current_gold(spark, landing_dir, "transaction")
    products = current_gold(spark, landing_dir, "product").select("ProductID", "Category")
    monthly = (tx.where(F.col("TransactionDate").isNotNull())
               .groupBy(_month("TransactionDate").alias("month"), "ProductID")
               .agg(F.count(F.lit(1)).alias("tx_count"),
                    F.sum(F.when(F.col("Amount") > 0, _dec("Amount"))).alias("g"),
                    F.sum(F.when(F.col("Amount") < 0, _dec("Amount"))).alias("r"),
                    F.sum(_dec("Amount")).alias("n")))
    zero = F.lit(0).cast(MONEY)
    return (monthly.join(F.broadcast(products), "ProductID", "left")
            .select("month", "ProductID", "Category", "tx_count",
                    _money(F.coalesce("g", zero)).alias("gross"),
                    _money(F.coalesce("r", zero)).alias("refunds"),
                    _money(F.coalesce("n", zero)).alias("net")))


def top_customers_by_net_paid(spark: SparkSession, landing_dir: str, top: int = 100
                              ) -> DataFrame:
    """The customers who paid the most net premium (a top-k report)."""
    tx = current_gold(spark, landing_dir, "transaction")
    totals = (tx.where(F.col("CustomerID").isNotNull())
              .groupBy("CustomerID")
              .agg(_money(F.sum(_dec("Amount"))).alias("net_paid"),
                   F.count(F.lit(1)).alias("tx_count")))
    best = totals.orderBy(F.col("net_paid").desc_nulls_last(), F.col("CustomerID")).limit(top)
    w = Window.orderBy(F.col("net_paid").desc_nulls_last(), F.col("CustomerID"))
    return best.select(F.row_number().over(w).cast("int").alias("position"),
                       "CustomerID", "net_paid", "tx_count")


def payment_channel_mix(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Yearly counts and shares of channel and payment-method pairs."""
    tx = current_gold(spark, landing_dir, "transaction")
    counts = (tx.where(F.col("TransactionDate").isNotNull())
              .groupBy(F.year("TransactionDate").cast("int").alias("year"),
                       "Channel", "PaymentMethod")
              .agg(F.count(F.lit(1)).alias("tx_count")))
    year_total = F.sum("tx_count").over(Window.partitionBy("year"))
    return counts.withColumn("share", F.col("tx_count") / year_total)


def transaction_amount_outliers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Payments more than three population standard deviations from their product mean.

    The mean and variance come from exact decimal sums of x and x squared
    per product (one partial aggregate), so they are reproducible; the
    per-product statistics table is then joined back to the payments.
    """
    tx = current_gold(spark, landing_dir, "transaction")
    pos = tx.where(F.col("ProductID").isNotNull() & (F.col("Amount") > 0))
    stats = (pos.groupBy("ProductID")
             .agg(F.count(F.lit(1)).alias("n"),
                  F.sum(_dec("Amount")).alias("s"),
                  F.sum(_dec("Amount") * _dec("Amount")).alias("q")))
    n = F.col("n").cast("double")
    mean = F.col("s").cast("double") / n
    var = F.greatest(F.col("q").cast("double") / n - mean * mean, F.lit(0.0))
    stats = stats.select("ProductID", mean.alias("mean_amount"),
                         F.sqrt(var).alias("std_amount"))
    z = (F.col("Amount") - F.col("mean_amount")) / F.col("std_amount")
    return (pos.select("TransactionID", "ProductID", "Amount").join(stats, "ProductID")
            .where((F.col("std_amount") > 0)
                   & (F.abs(F.col("Amount") - F.col("mean_amount")) > 3 * F.col("std_amount")))
            .select("TransactionID", "ProductID", "Amount", "mean_amount", "std_amount",
                    z.alias("z")))


TX_COLUMNS = ["TransactionID", "PolicyNo", "CustomerID", "ProductID", "TransactionDate",
              "Amount", "PaymentMethod", "Channel"]


def _current_transactions(spark: SparkSession, landing_dir: str, wanted: Column) -> DataFrame:
    """Current transactions that are ``wanted``.

    Only transactions with some wanted version are brought together by id, so the
    filter reaches the scan and a lookup does not shuffle the whole table.
    """
    raw = read_landing(spark, landing_dir, TRANSACTION.landing)
    ids = with_loaded_at(TRANSACTION, raw).where(wanted).select(F.col("TransactionID").alias("wanted_id")).distinct()
    versions = raw.join(ids, F.col("TransactionID").eqNullSafe(F.col("wanted_id")), "left_semi")
    return (with_loaded_at(TRANSACTION, current_rows(versions, TRANSACTION.key))
            .where(wanted).select(*TX_COLUMNS))


def transactions_of_customer(spark: SparkSession, landing_dir: str,
                             customer_id: str = "CUS0000000007") -> DataFrame:
    """All current transactions of one customer (exact id match)."""
    return _current_transactions(spark, landing_dir, F.col("CustomerID") == F.lit(customer_id))


def transactions_in_date_range(spark: SparkSession, landing_dir: str,
                               from_date: dt.date = dt.date(2024, 1, 1),
                               to_date: dt.date = dt.date(2024, 1, 31)) -> DataFrame:
    """All current transactions dated within an inclusive range."""
    return _current_transactions(spark, landing_dir,
                                 F.col("TransactionDate").between(F.lit(from_date), F.lit(to_date)))


def transaction_customer_enriched(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every current transaction with its customer's name and location.

    The fleet account's rows are joined against a broadcast of its single
    customer row; every other customer goes through a shuffle join.
    """
    tx = current_gold(spark, landing_dir, "transaction").select(*TX_COLUMNS)
    customers = (current_gold(spark, landing_dir, "customer")
                 .select("CustomerID", "FullName", "City", "Country"))
    hot = hot_keys(read_landing(spark, landing_dir, "raw_transaction"), "CustomerID")
    return skew_safe_join(tx, customers, "CustomerID", "left", hot=hot).select(
        *TX_COLUMNS, "FullName", "City", "Country")


# ------------------------------------------------------------------ claims
def claims_by_type_status_month(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Monthly claim counts and claimed amounts by claim type and decision."""
    claims = current_gold(spark, landing_dir, "claim")
    return (claims.where(F.col("ClaimDate").isNotNull())
            .groupBy(_month("ClaimDate").alias("month"), "ClaimType", "Status")
            .agg(F.count(F.lit(1)).alias("claims"),
                 _money(F.sum(_dec("Amount"))).alias("amount_sum"),
                 F.count(F.when(F.col("Amount").isNull(), 1)).alias("amount_missing")))


def claim_incident_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per current claim: incident count, first incident date, worst severity, text size."""
    claims = current_gold(spark, landing_dir, "claim").select("ClaimID")
    incidents = current_gold(spark, landing_dir, "incident")
    per_claim = (incidents.where(F.col("ClaimID").isNotNull())
                 .groupBy("ClaimID")
                 .agg(F.count(F.lit(1)).alias("incident_count"),
                      F.min("IncidentDate").alias("first_incident_date"),
                      F.max(C.severity_rank("Severity")).alias("worst"),
                      F.sum(F.length("Description")).alias("chars")))
    label = None
    for i, level in enumerate(C.SEVERITY_ORDER, start=1):
        label = (F.when(F.col("worst") == i, level) if label is None
                 else label.when(F.col("worst") == i, level))
    return (claims.join(per_claim, "ClaimID", "left")
            .select("ClaimID",
                    F.coalesce("incident_count", F.lit(0)).cast("bigint").alias("incident_count"),
                    "first_incident_date",
                    label.alias("max_severity"),
                    F.coalesce("chars", F.lit(0)).cast("bigint").alias("description_chars")))


def _age_years(birth: Column, on: Column) -> Column:
    """Completed years from ``birth`` to ``on``."""
    before_birthday = ((F.month(on) < F.month(birth))
                       | ((F.month(on) == F.month(birth))
                          & (F.dayofmonth(on) < F.dayofmonth(birth))))
    return F.year(on) - F.year(birth) - F.when(before_birthday, 1).otherwise(0)


def claims_by_age_band(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Claims and approved amounts by the holder's age at the claim date."""
    claims = current_gold(spark, landing_dir, "claim").select("ClaimID", "PolicyID", "ClaimDate",
                                                              "Amount", "Status")
    policies = current_gold(spark, landing_dir, "policy").select(
        F.col("PolicyNo").alias("PolicyID"), "CustomerID")
    customers = current_gold(spark, landing_dir, "customer").select("CustomerID", "DOB")
    linked = (claims.join(policies, "PolicyID", "left")
              .join(customers, "CustomerID", "left"))
    age = _age_years(F.col("DOB"), F.col("ClaimDate"))
    band = (F.when(age.isNull() | (age < 18), "unknown")
            .when(age <= 25, "18-25").when(age <= 35, "26-35")
            .when(age <= 50, "36-50").when(age <= 65, "51-65").otherwise("66+"))
    zero = F.lit(0).cast(MONEY)
    return (linked.groupBy(band.alias("band"))
            .agg(F.count(F.lit(1)).alias("claims"),
                 _money(F.coalesce(F.sum(F.when(F.col("Status") == "Approved", _dec("Amount"))),
                                   zero)).alias("approved_amount")))


def loss_ratio_by_product(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Approved claim amounts against net premiums, per product of the policies."""
    policies = (current_gold(spark, landing_dir, "policy")
                .where(F.col("ProductID").isNotNull()).select("PolicyNo", "ProductID"))
    paid = _payments_per_policy(current_gold(spark, landing_dir, "transaction"))
    claimed = _claims_per_policy(current_gold(spark, landing_dir, "claim"))
    zero = F.lit(0).cast(MONEY)
    per_product = (policies.join(paid, "PolicyNo", "left")
                   .join(claimed, policies["PolicyNo"] == claimed["PolicyID"], "left")
                   .groupBy("ProductID")
                   .agg(F.count(F.lit(1)).alias("policies"),
                        F.coalesce(F.sum("paid"), zero).alias("p"),
                        F.coalesce(F.sum("approved"), zero).alias("a")))
    premium = _money(F.col("p"))
    approved = _money(F.col("a"))
    return per_product.select(
        "ProductID", "policies", premium.alias("premium_net"), approved.alias("approved_claims"),
        F.when(premium > 0, approved / premium).alias("loss_ratio"))


def claim_outside_policy_period(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Current claims dated before their policy started or after it ended."""
    claims = current_gold(spark, landing_dir, "claim").select("ClaimID", "PolicyID", "ClaimDate")
    policies = current_gold(spark, landing_dir, "policy").select(
        F.col("PolicyNo").alias("PolicyID"), "StartDate", "EndDate")
    joined = (claims.join(policies, "PolicyID")
              .where(F.col("ClaimDate").isNotNull() & F.col("StartDate").isNotNull()
                     & F.col("EndDate").isNotNull()))
    before = F.col("ClaimDate") < F.col("StartDate")
    after = F.col("ClaimDate") > F.col("EndDate")
    days = F.when(before, F.datediff("StartDate", "ClaimDate")).otherwise(
        F.datediff("ClaimDate", "EndDate"))
    return (joined.where(before | after)
            .select("ClaimID", "PolicyID", "ClaimDate", "StartDate", "EndDate",
                    days.cast("int").alias("days_outside")))


def duplicate_claim_candidates(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Pairs of different current claims with the same policy, date and amount.

    An equi-join on the three values, so only true pairs are ever formed.
    """
    claims = (current_gold(spark, landing_dir, "claim")
              .where(F.col("PolicyID").isNotNull() & F.col("ClaimDate").isNotNull()
                     & F.col("Amount").isNotNull())
              .select("ClaimID", "PolicyID", "ClaimDate", "Amount"))
    a, b = claims.alias("a"), claims.alias("b")
    return (a.join(b, ["PolicyID", "ClaimDate", "Amount"])
            .where(F.col("a.ClaimID") < F.col("b.ClaimID"))
            .select(F.col("a.ClaimID").alias("claim_a"), F.col("b.ClaimID").alias("claim_b"),
                    "PolicyID", "ClaimDate", "Amount"))


# ------------------------------------------------------ agents and customers
def _agent_book(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per agent id: policies, active policies, premium, claims, approved amount."""
    policies = current_gold(spark, landing_dir, "policy").select("PolicyNo", "AgentID", "Status")
    paid = _payments_per_policy(current_gold(spark, landing_dir, "transaction"))
    claimed = _claims_per_policy(current_gold(spark, landing_dir, "claim"))
    return (policies.where(F.col("AgentID").isNotNull())
            .join(paid, "PolicyNo", "left")
            .join(claimed, policies["PolicyNo"] == claimed["PolicyID"], "left")
            .groupBy("AgentID")
            .agg(F.count(F.lit(1)).alias("policies"),
                 F.count(F.when(F.col("Status") == "Active", 1)).alias("active_policies"),
                 F.sum("paid").alias("paid"),
                 F.sum("n_claims").alias("claims"),
                 F.sum("approved").alias("approved")))


def agent_performance(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per current agent: policies sold, active ones, premium, claims, approvals."""
    agents = current_gold(spark, landing_dir, "agent").select("AgentID", "Region",
                                                              "PerformanceRating")
    zero = F.lit(0).cast(MONEY)
    return (agents.join(_agent_book(spark, landing_dir), "AgentID", "left")
            .select("AgentID", "Region", "PerformanceRating",
                    F.coalesce("policies", F.lit(0)).cast("bigint").alias("policies"),
                    F.coalesce("active_policies", F.lit(0)).cast("bigint").alias("active_policies"),
                    _money(F.coalesce("paid", zero)).alias("premium_net"),
                    F.coalesce("claims", F.lit(0)).cast("bigint").alias("claims"),
                    _money(F.coalesce("approved", zero)).alias("approved_amount")))


def agent_rank_in_region(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Agents ranked inside their region by net premium on their policies."""
    agents = current_gold(spark, landing_dir, "agent").select("AgentID", "Region")
    zero = F.lit(0).cast(MONEY)
    scored = (agents.join(_agent_book(spark, landing_dir).select("AgentID", "paid"),
                          "AgentID", "left")
              .select("Region", "AgentID", _money(F.coalesce("paid", zero)).alias("premium_net")))
    return rank_within(scored, "Region", "premium_net", descending=True, name="rank")


def customer_360(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One profile row per current customer: policies, claims and payments."""
    customers = current_gold(spark, landing_dir, "customer").select("CustomerID", "FullName",
                                                                    "City")
    policies = current_gold(spark, landing_dir, "policy").select("PolicyNo", "CustomerID",
                                                                 "Status")
    claimed = _claims_per_policy(current_gold(spark, landing_dir, "claim"))
    book = (policies.where(F.col("CustomerID").isNotNull())
            .join(claimed, policies["PolicyNo"] == claimed["PolicyID"], "left")
            .groupBy("CustomerID")
            .agg(F.count(F.lit(1)).alias("policies"),
                 F.count(F.when(F.col("Status") == "Active", 1)).alias("active_policies"),
                 F.sum("n_claims").alias("claims"),
                 F.sum("approved").alias("approved")))
    tx = current_gold(spark, landing_dir, "transaction")
    payments = (tx.where(F.col("CustomerID").isNotNull())
                .groupBy("CustomerID")
                .agg(F.sum(_dec("Amount")).alias("net"),
                     F.min("TransactionDate").alias("first_payment"),
                     F.max("TransactionDate").alias("last_payment")))
    zero = F.lit(0).cast(MONEY)
    return (customers.join(book, "CustomerID", "left").join(payments, "CustomerID", "left")
            .select("CustomerID", "FullName", "City",
                    F.coalesce("policies", F.lit(0)).cast("bigint").alias("policies"),
                    F.coalesce("active_policies", F.lit(0)).cast("bigint").alias("active_policies"),
                    F.coalesce("claims", F.lit(0)).cast("bigint").alias("claims"),
                    _money(F.coalesce("approved", zero)).alias("approved_claim_amount"),
                    _money(F.coalesce("net", zero)).alias("net_paid"),
                    "first_payment", "last_payment"))


def customer_cohort_retention(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Customers paying in each month after joining, by join-month cohort."""
    customers = (current_gold(spark, landing_dir, "customer")
                 .where(F.col("JoinDate").isNotNull())
                 .select("CustomerID", _month("JoinDate").alias("cohort_month")))
    tx = current_gold(spark, landing_dir, "transaction")
    active = (tx.where(F.col("CustomerID").isNotNull() & F.col("TransactionDate").isNotNull()
                       & (F.col("Amount") > 0))
              .select("CustomerID", _month("TransactionDate").alias("m"))
              .distinct())
    offset = ((F.year("m") - F.year("cohort_month")) * 12
              + F.month("m") - F.month("cohort_month")).cast("int")
    activity = (active.join(customers, "CustomerID")
                .select("cohort_month", offset.alias("month_offset"))
                .where(F.col("month_offset") >= 0)
                .groupBy("cohort_month", "month_offset")
                .agg(F.count(F.lit(1)).alias("active_customers")))
    sizes = customers.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (activity.join(sizes, "cohort_month")
            .select("cohort_month", "month_offset", "cohort_size", "active_customers"))


# ---------------------------------------------------------------- policies
def renewal_rate_by_product_year(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Share of policies due in a year that have any renewal, per product."""
    policies = (current_gold(spark, landing_dir, "policy")
                .where(F.col("EndDate").isNotNull())
                .select("PolicyNo", "ProductID", F.year("EndDate").cast("int").alias("end_year")))
    renewed = (read_landing(spark, landing_dir, "raw_renewal")
               .where(F.col("PolicyNo").isNotNull())
               .select("PolicyNo").distinct().withColumn("has_renewal", F.lit(1)))
    return (policies.join(renewed, "PolicyNo", "left")
            .groupBy("ProductID", "end_year")
            .agg(F.count(F.lit(1)).alias("policies_due"),
                 F.count("has_renewal").alias("renewed"))
            .withColumn("renewal_rate", F.col("renewed") / F.col("policies_due")))


def policies_in_force_monthly(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Active policies and their customers in force at each calendar month end.

    Each policy is expanded to the month ends inside its period (an equi-join
    key), then joined with the calendar's month ends, so the work grows with
    policies times months covered, never with policies times the calendar.
    """
    calendar = current_calendar_month_ends(spark, landing_dir)
    policies = (current_gold(spark, landing_dir, "policy")
                .where((F.col("Status") == "Active") & F.col("StartDate").isNotNull()
                       & F.col("EndDate").isNotNull()
                       & (F.col("StartDate") <= F.col("EndDate"))))
    months = F.sequence(F.trunc("StartDate", "month").cast("date"),
                        F.trunc("EndDate", "month").cast("date"), F.expr("INTERVAL 1 MONTH"))
    spans = (policies.select("PolicyNo", "CustomerID", "StartDate", "EndDate",
                             F.explode(months).alias("m"))
             .withColumn("month_end", F.last_day("m"))
             .where(F.col("month_end").between(F.col("StartDate"), F.col("EndDate"))))
    counts = (spans.join(F.broadcast(calendar), "month_end")
              .groupBy("month_end")
              .agg(F.count(F.lit(1)).alias("policies_in_force"),
                   F.countDistinct("CustomerID").alias("customers_in_force")))
    return (calendar.join(counts, "month_end", "left")
            .select("month_end",
                    F.coalesce("policies_in_force", F.lit(0)).cast("bigint")
                    .alias("policies_in_force"),
                    F.coalesce("customers_in_force", F.lit(0)).cast("bigint")
                    .alias("customers_in_force")))


def current_calendar_month_ends(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Distinct calendar dates that are the last day of their month.

    The calendar is a fixed-size dimension (one row per day), which is what
    makes broadcasting it safe.
    """
    dates = read_landing(spark, landing_dir, "raw_date").select(
        C.parse_date("FullDate", "dd/MM/yyyy").alias("month_end"))
    return (dates.where(F.col("month_end").isNotNull()
                        & (F.col("month_end") == F.last_day("month_end")))
            .distinct())


def policy_expiry_watchlist(spark: SparkSession, landing_dir: str,
                            as_of: dt.date = dt.date(2025, 6, 30), days: int = 30) -> DataFrame:
    """Active policies ending within ``days`` of ``as_of`` with no renewal yet."""
    policies = (current_gold(spark, landing_dir, "policy")
                .where((F.col("Status") == "Active")
                       & F.col("EndDate").between(F.lit(as_of), F.date_add(F.lit(as_of), days))))
    renewals = (read_landing(spark, landing_dir, "raw_renewal")
                .select(F.col("PolicyNo").alias("rPolicyNo"),
                        C.parse_date_any("RenewalDate", ("yyyy/MM/dd", "dd/MM/yyyy"))
                        .alias("RenewalDate"))
                .where(F.col("RenewalDate").isNotNull() & F.col("rPolicyNo").isNotNull()))
    cond = ((policies["PolicyNo"] == renewals["rPolicyNo"])
            & (renewals["RenewalDate"] >= policies["StartDate"]))
    return (policies.join(renewals, cond, "left_anti")
            .select("PolicyNo", "CustomerID", "AgentID", "EndDate",
                    F.datediff("EndDate", F.lit(as_of)).cast("int").alias("days_left")))


def policy_star_wide(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One wide row per current policy with customer, product and agent attributes."""
    policies = current_gold(spark, landing_dir, "policy")
    customers = current_gold(spark, landing_dir, "customer").select("CustomerID", "FullName",
                                                                    "Country")
    products = current_gold(spark, landing_dir, "product").select("ProductID", "ProductName",
                                                                  "Category", "Premium")
    agents = current_gold(spark, landing_dir, "agent").select("AgentID", "AgentName", "Region")
    return (policies.join(customers, "CustomerID", "left")
            .join(F.broadcast(products), "ProductID", "left")
            .join(agents, "AgentID", "left")
            .select("PolicyNo", "StartDate", "EndDate", "Status", "FullName", "Country",
                    "ProductName", "Category", "Premium", "AgentName", "Region"))


def renewal_collections_monthly(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Monthly renewal money collected per payment method."""
    renewals = current_gold(spark, landing_dir, "renewal")
    return (renewals.where(F.col("RenewalDate").isNotNull())
            .groupBy(_month("RenewalDate").alias("month"), "PaymentMethod")
            .agg(F.count(F.lit(1)).alias("renewals"),
                 _money(F.sum(_dec("Amount"))).alias("amount_sum"),
                 F.count(F.when(F.col("Amount").isNull(), 1)).alias("amount_missing")))
