"""Reports for the accounts department, and the premium fact table behind them.

Commission, earned premium, arrears and claim reserves all start from current
records.  Payments are added up per policy before any join, and money is summed
as exact decimals.  Only the product catalogue and the calendar, which do not
grow with the data, are broadcast.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aurum.functions import cleaners as C
from aurum.functions.gold_rules import CLAIM, DATE_DIM, GOLD_SPECS, clean, with_loaded_at
from aurum.operators.versions import current_gold, distinct_versions
from aurum.session import run_dir
from aurum.sources.landing import read_landing
from aurum.sources.warehouse import Warehouse

MONEY = "decimal(38,6)"
COMMISSION_RATES = {"Life": 0.2, "Property": 0.15, "Travel": 0.15}
OTHER_RATE = 0.1
DECISIONS = ("approved", "rejected", "declined")


def _month(day: str) -> Column:
    return F.trunc(F.col(day), "month").cast("date")


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def agent_commission_statement(spark: SparkSession, landing_dir: str,
                               rates: dict[str, float] | None = None) -> DataFrame:
    """Monthly net premium and commission of each agent.

    An agent earns on the payments for their policies, at the rate of the policy's
    product category; refunds reduce both sums.
    """
    rate = F.lit(Decimal(str(OTHER_RATE))).cast("decimal(6,4)")
    for category, share in (COMMISSION_RATES if rates is None else rates).items():
        rate = F.when(F.col("Category") == category, F.lit(Decimal(str(share))).cast("decimal(6,4)")).otherwise(rate)
    paid = (current_gold(spark, landing_dir, "transaction")
            .where("PolicyNo is not null and TransactionDate is not null and Amount is not null")
            .groupBy("PolicyNo", _month("TransactionDate").alias("month"))
            .agg(F.sum(F.col("Amount").try_cast(MONEY)).alias("paid")))
    policies = (current_gold(spark, landing_dir, "policy").where("AgentID is not null")
                .select("PolicyNo", "AgentID", "ProductID"))
    products = current_gold(spark, landing_dir, "product").select("ProductID", "Category")
    agents = current_gold(spark, landing_dir, "agent").select("AgentID", "AgentName")
    totals = (paid.join(policies, "PolicyNo").join(F.broadcast(products), "ProductID", "left")
              .groupBy("month", "AgentID")
              .agg(F.sum("paid").cast("double").alias("net_premium"),
                   F.sum(F.col("paid").cast("decimal(28,6)") * rate).cast("double").alias("commission")))
    return totals.join(agents, "AgentID", "left").select("month", "AgentID", "AgentName", "net_premium", "commission")


def _decided_claims(raw: DataFrame) -> DataFrame:
    """Every decided claim with its month and the months until its decision.

    The first landing row that approves, rejects or declines a claim decides it, and
    gives its values.
    """
    said = F.lower(F.regexp_replace("Status", r"^\s+|\s+$", ""))
    decisions = with_loaded_at(CLAIM, raw.where(said.isin(*DECISIONS)))
    first = (decisions.groupBy("ClaimID")
             .agg(F.min_by(F.struct("ClaimDate", "Amount", "Status", "LoadedAt"), "LoadedAt").alias("c")).select("ClaimID", "c.*"))
    return (first.where("ClaimDate is not null")
            .select("ClaimID", _month("ClaimDate").alias("claim_month"), F.col("Amount").try_cast(MONEY).alias("Amount"), "Status",
                    (_month_number(C.utc_date("LoadedAt")) - _month_number(F.col("ClaimDate"))).alias("months_to_decision"))
            .where("months_to_decision >= 0"))


def claim_reserve_triangle(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Claim amounts by claim month and months until the decision, empty cells included.

    ``approved_to_date`` adds up the approved amounts of a claim month.
    """
    raw = read_landing(spark, landing_dir, "raw_claim")
    cells = (_decided_claims(raw).groupBy("claim_month", "months_to_decision")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("Amount").alias("a"),
                  F.sum(F.when(F.col("Status") == "Approved", F.col("Amount"))).alias("ok")))
    newest = raw.agg(_month_number(C.utc_date(F.max("LoadedAt")))).first()[0]
    grid = (cells.select("claim_month").distinct().withColumn("months_to_decision", F.explode(
        F.sequence(F.lit(0), F.lit(newest).cast("int") - _month_number(F.col("claim_month"))))))
    zero = F.lit(0).cast(MONEY)
    so_far = Window.partitionBy("claim_month").orderBy("months_to_decision")
    return (grid.join(cells, ["claim_month", "months_to_decision"], "left")
            .select("claim_month", "months_to_decision", F.coalesce("n", F.lit(0).cast("long")).alias("decided_claims"),
                    F.coalesce("a", zero).cast("double").alias("amount"),
                    F.coalesce("ok", zero).cast("double").alias("approved_amount"),
                    F.coalesce(F.sum("ok").over(so_far), zero).cast("double").alias("approved_to_date")))


def earned_premium_monthly(spark: SparkSession, landing_dir: str, as_of: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """Premium earned in each month per product: a 365th of the yearly premium for every day of cover."""
    policies = (current_gold(spark, landing_dir, "policy").where("Status = 'Active'")
                .select("ProductID", "StartDate", F.when(F.col("EndDate").isNotNull(), F.least("EndDate", F.lit(as_of))).alias("until"))
                .where("StartDate <= until"))
    months = F.sequence(_month("StartDate"), _month("until"), F.expr("INTERVAL 1 MONTH"))
    days = F.datediff(F.least("until", F.last_day("month")), F.greatest("StartDate", "month")) + 1
    products = current_gold(spark, landing_dir, "product").select("ProductID", "Premium")
    return (policies.withColumn("month", F.explode(months)).groupBy("month", "ProductID")
            .agg(F.count(F.lit(1)).alias("policies"), F.sum(days).alias("cover_days"))
            .join(F.broadcast(products), "ProductID", "left")
            .select("month", "ProductID", "policies", "cover_days",
                    (F.col("cover_days") * F.col("Premium") / 365).alias("earned_premium")))


def premium_arrears_report(spark: SparkSession, landing_dir: str, as_of: dt.date = dt.date(2025, 6, 30),
                           grace_days: int = 30) -> DataFrame:
    """Policies in force on ``as_of`` without a payment for more than ``grace_days``, with the premium overdue."""
    policies = (current_gold(spark, landing_dir, "policy").where("Status = 'Active'")
                .where(F.lit(as_of).between(F.col("StartDate"), F.col("EndDate")))
                .select("PolicyNo", "CustomerID", "ProductID", "StartDate"))
    last = (current_gold(spark, landing_dir, "transaction")
            .where((F.col("Amount") > 0) & (F.col("TransactionDate") <= F.lit(as_of)) & F.col("PolicyNo").isNotNull())
            .groupBy("PolicyNo").agg(F.max("TransactionDate").alias("last_payment")))
    products = current_gold(spark, landing_dir, "product").select("ProductID", "Premium")
    return (policies.join(last, "PolicyNo", "left")
            .withColumn("days_unpaid", F.datediff(F.lit(as_of), F.coalesce("last_payment", "StartDate")))
            .where(F.col("days_unpaid") > grace_days).join(F.broadcast(products), "ProductID", "left")
            .select("PolicyNo", "CustomerID", "ProductID", "last_payment", "days_unpaid",
                    (F.col("Premium") * F.col("days_unpaid") / 365).alias("amount_overdue")))


def _known_on(spark: SparkSession, landing_dir: str, table: str, column: str, name: str) -> DataFrame:
    """Each record's ``column`` with the days on which it was the newest known: (key, since, until, name).

    A record's first version also stands for all days before it landed (``since`` is null),
    so every day meets exactly one row of a known record.
    """
    spec = GOLD_SPECS[table]
    versions = with_loaded_at(spec, distinct_versions(read_landing(spark, landing_dir, spec.landing), spec.key))
    in_turn, day = Window.partitionBy(spec.key).orderBy("LoadedAt"), C.utc_date("LoadedAt")
    return versions.select(F.col(spec.key).alias(f"{name}_key"), F.col(column).alias(name),
                           F.when(F.row_number().over(in_turn) > 1, day).alias(f"{name}_since"),
                           F.lead(day).over(in_turn).alias(f"{name}_until"))


def premium_fact_build(spark: SparkSession, landing_dir: str, root: str | None = None) -> DataFrame:
    """Write and return ``gold.premium_fact``: every transaction with what was known on its date.

    That is the policy's status, the customer's city and the product's premium in the
    last version that landed by the end of the day, or the first one if none had.
    """
    facts = current_gold(spark, landing_dir, "transaction").withColumn(
        "on_day", F.coalesce("TransactionDate", F.expr("DATE '0001-01-01'")))
    for key, table, column, name in (("PolicyNo", "policy", "Status", "policy_status"),
                                     ("CustomerID", "customer", "City", "customer_city"),
                                     ("ProductID", "product", "Premium", "list_premium")):
        known = _known_on(spark, landing_dir, table, column, name)
        since, until = F.col(f"{name}_since"), F.col(f"{name}_until")
        valid = (since.isNull() | (since <= F.col("on_day"))) & (until.isNull() | (F.col("on_day") < until))
        facts = facts.join(F.broadcast(known) if table == "product" else known,
                           (F.col(key) == F.col(f"{name}_key")) & valid, "left")
    calendar = (clean(DATE_DIM, read_landing(spark, landing_dir, "raw_date")).where("FullDate is not null")
                .groupBy(F.col("FullDate").alias("TransactionDate")).agg(F.min("DateKey").alias("DateKey")))
    facts = facts.join(F.broadcast(calendar), "TransactionDate", "left").select(
        "TransactionID", "DateKey", "PolicyNo", "CustomerID", "ProductID", "policy_status", "customer_city",
        "list_premium", "Amount")
    warehouse = Warehouse(spark, root or run_dir(spark, "premium-fact"))
    warehouse.create_namespace("gold")
    table = warehouse.table("gold.premium_fact")
    table.overwrite(facts, mode="replace")
    return table.read()
