"""Data-quality checks on the landing tables and their cleaned form.

Each check is one or two aggregations over whole tables.  Joins that test
references aggregate the child side per value first, so a hot value (one
account holding a tenth of the rows) becomes a single row before any shuffle
join, and the anti-join only ever sees distinct values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.functions import cleaners as C
from aurum.functions.gold_rules import GOLD_SPECS, TRANSACTION, clean
from aurum.operators.skew import hot_keys, skew_safe_join
from aurum.operators.versions import current_rows
from aurum.plans.gold import GOLD_ORDER, declare
from aurum.session import run_dir
from aurum.sources.landing import LANDING_TABLES, read_landing
from aurum.sources.warehouse import Warehouse

# The references between landing tables: (child table, column, parent table, column).
REFERENCES = (
    ("raw_policy", "CustomerID", "raw_customer", "CustomerID"),
    ("raw_policy", "ProductID", "raw_product", "ProductID"),
    ("raw_policy", "AgentID", "raw_agent", "AgentID"),
    ("raw_claim", "PolicyID", "raw_policy", "PolicyNo"),
    ("raw_incident", "ClaimID", "raw_claim", "ClaimID"),
    ("raw_renewal", "PolicyNo", "raw_policy", "PolicyNo"),
    ("raw_transaction", "PolicyNo", "raw_policy", "PolicyNo"),
    ("raw_transaction", "CustomerID", "raw_customer", "CustomerID"),
    ("raw_transaction", "ProductID", "raw_product", "ProductID"),
)


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, 1))


# ----------------------------------------------------------------- quarantine
def quarantine_reasons() -> Column:
    """Failing tests of a cleaned transaction, in a fixed order, comma-joined."""
    return F.concat_ws(",",
                       F.when(F.col("PolicyNo").isNull(), "missing_policy"),
                       F.when(F.col("TransactionDate").isNull(), "bad_date"),
                       F.when(F.col("Amount").isNull(), "bad_amount"))


def load_with_quarantine(wh: Warehouse, landing: DataFrame) -> tuple:
    """Load passing transactions into gold and failing ones into a quarantine table.

    Both tables come from one cleaned projection of the landing rows; the
    landing rows are split by the same predicate, so the counts add up.
    """
    table = declare(wh, TRANSACTION)
    cleaned = (clean(TRANSACTION, landing.withColumns({
        "raw_date": F.col("TransactionDate"), "raw_amount": F.col("Amount")}))
        .withColumn("reason", quarantine_reasons()))
    passing = cleaned.where(F.col("reason") == "").select(*TRANSACTION.columns)
    failing = cleaned.where(F.col("reason") != "").select(
        "TransactionID", "LoadedAt", "PolicyNo", "raw_date", "raw_amount", "reason")
    table.overwrite(passing, mode=TRANSACTION.write_mode)
    quarantine = wh.table("gold.transaction_quarantine")
    quarantine.overwrite(failing, mode="replace")
    return table, quarantine


def transaction_quarantine(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Transactions set aside with the reasons they cannot be loaded."""
    wh = Warehouse(spark, run_dir(spark, "quarantine"))
    _, quarantine = load_with_quarantine(
        wh, read_landing(spark, landing_dir, TRANSACTION.landing))
    return quarantine.read()


# -------------------------------------------------------------- null profile
def _raw_source(table: str, column: str) -> str:
    return "ClaimAmount" if (table, column) == ("claim", "Amount") else column


def null_profile(spark: SparkSession, landing_dir: str, table: str) -> DataFrame:
    """Nulls before and after cleaning for each output column of one gold load."""
    spec = GOLD_SPECS[table]
    raw = read_landing(spark, landing_dir, spec.landing)
    cols = spec.output_columns
    renamed = raw.select(*[F.col(c).alias(f"raw__{c}") for c in raw.columns], *raw.columns)
    cleaned = clean(spec, renamed)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in cols:
        r = F.col(f"raw__{_raw_source(table, c)}")
        aggs += [_count_if(r.isNull()).alias(f"{c}__raw"),
                 _count_if(F.col(c).isNull()).alias(f"{c}__clean"),
                 _count_if(r.isNotNull() & F.col(c).isNull()).alias(f"{c}__lost")]
    wide = cleaned.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}__raw`, `{c}__clean`, `{c}__lost`" for c in cols)
    return wide.select(
        F.lit(table).alias("table_name"),
        F.expr(f"stack({len(cols)}, {stack}) AS (column_name, raw_nulls, clean_nulls, lost)"),
        "rows").select("table_name", "column_name", "rows", "raw_nulls", "clean_nulls", "lost")


def landing_null_profile(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per gold column: landing nulls, nulls after cleaning and values cleaning lost."""
    out = None
    for table in GOLD_ORDER:
        part = null_profile(spark, landing_dir, table)
        out = part if out is None else out.unionByName(part)
    return out


# ------------------------------------------------------------- references
def orphan_counts(child: DataFrame, column: str, parent: DataFrame, parent_column: str
                  ) -> DataFrame:
    """child_rows, orphan_rows and orphan_values of one reference (one row)."""
    values = (child.where(F.col(column).isNotNull())
              .groupBy(F.col(column).alias("v")).agg(F.count(F.lit(1)).alias("n")))
    keys = parent.select(F.col(parent_column).alias("v")).where(F.col("v").isNotNull()).distinct()
    marked = values.join(keys.withColumn("__known", F.lit(1)), "v", "left")
    orphan = F.col("__known").isNull()
    return marked.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("child_rows"),
                      F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).alias("orphan_rows"),
                      _count_if(orphan).alias("orphan_values"))


def orphan_reference_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """References between landing tables that point at no existing record."""
    out = None
    for child_t, child_c, parent_t, parent_c in REFERENCES:
        counts = orphan_counts(read_landing(spark, landing_dir, child_t), child_c,
                               read_landing(spark, landing_dir, parent_t), parent_c)
        part = counts.select(F.lit(f"{child_t}.{child_c}").alias("child"),
                             F.lit(f"{parent_t}.{parent_c}").alias("parent"),
                             F.col("child_rows").cast("bigint").alias("child_rows"),
                             F.col("orphan_rows").cast("bigint").alias("orphan_rows"),
                             F.col("orphan_values").cast("bigint").alias("orphan_values"))
        out = part if out is None else out.unionByName(part)
    return out


# -------------------------------------------------------------- duplicates
def duplicate_summary(df: DataFrame, name: str) -> DataFrame:
    """Rows, distinct rows, copies, keys and keys with several versions."""
    key = df.columns[0]
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    keys = rows.groupBy(key).agg(F.count(F.lit(1)).alias("__versions"),
                                 F.sum("__n").alias("__rows"))
    return keys.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("__rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("__versions"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        _count_if(F.col("__versions") >= 2).alias("keys_with_versions"),
    ).select("table_name", "rows", "distinct_rows",
             (F.col("rows") - F.col("distinct_rows")).alias("exact_copies"),
             "distinct_keys", "keys_with_versions")


def landing_duplicate_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Exact copies and multi-version records in every landing table."""
    out = None
    for name in LANDING_TABLES:
        part = duplicate_summary(read_landing(spark, landing_dir, name), name)
        out = part if out is None else out.unionByName(part)
    return out


# ------------------------------------------------------------ late arrivals
def late_arrival_report(spark: SparkSession, landing_dir: str, threshold_days: int = 2
                        ) -> DataFrame:
    """Per arrival day, transactions that landed more than ``threshold_days`` late."""
    raw = read_landing(spark, landing_dir, "raw_transaction")
    arrival = C.utc_date("LoadedAt")
    tx_date = C.parse_date("TransactionDate", "yyyy/MM/dd")
    lag = F.datediff(arrival, tx_date)
    return (raw.select(arrival.alias("arrival_date"), tx_date.alias("d"), lag.alias("lag"))
            .groupBy("arrival_date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count("d").alias("dated_rows"),
                 _count_if(F.col("lag") > threshold_days).alias("late_rows"),
                 F.max("lag").cast("int").alias("max_lag_days")))


# ---------------------------------------------------------------- calendar
def date_dim_gap_check(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Missing days, repeated days and mismatched keys of the loaded calendar."""
    spec = GOLD_SPECS["date_dim"]
    cal = clean(spec, read_landing(spark, landing_dir, spec.landing)).select("DateKey", "FullDate")
    expected_key = F.date_format("FullDate", "yyyyMMdd").cast("int")
    mismatch = F.col("DateKey").isNull() | (F.col("DateKey") != expected_key)
    per_day = (cal.where(F.col("FullDate").isNotNull()).groupBy("FullDate")
               .agg(F.count(F.lit(1)).alias("n"), _count_if(mismatch).alias("bad")))
    bounds = per_day.agg(F.min("FullDate").alias("lo"), F.max("FullDate").alias("hi")).first()
    no_date = (cal.where(F.col("FullDate").isNull())
               .agg(F.count(F.lit(1)).alias("rows"))
               .where(F.col("rows") > 0)
               .select(F.lit(None).cast("date").alias("FullDate"),
                       F.lit("no_date").alias("issue"), "rows"))
    if bounds is None or bounds.lo is None:
        return no_date
    first = bounds.lo
    span = (bounds.hi - bounds.lo).days + 1
    days = spark.range(span).select(F.date_add(F.lit(first), F.col("id").cast("int"))
                                    .alias("FullDate"))
    joined = days.join(per_day, "FullDate", "left")
    issues = joined.select("FullDate", F.explode(F.array(
        F.when(F.col("n").isNull(), F.struct(F.lit("missing").alias("issue"),
                                             F.lit(0).cast("bigint").alias("rows"))),
        F.when(F.col("n") >= 2, F.struct(F.lit("repeated").alias("issue"),
                                         F.col("n").alias("rows"))),
        F.when(F.col("bad") >= 1, F.struct(F.lit("key_mismatch").alias("issue"),
                                           F.col("bad").alias("rows"))),
    )).alias("x")).where(F.col("x").isNotNull()).select("FullDate", "x.issue", "x.rows")
    return issues.unionByName(no_date)


# --------------------------------------------------------- policy mismatch
def transaction_policy_mismatch(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Current transactions whose customer or product disagrees with their policy."""
    raw_tx = read_landing(spark, landing_dir, "raw_transaction")
    tx = (current_rows(raw_tx, "TransactionID")
          .where(F.col("PolicyNo").isNotNull())
          .select("TransactionID", "PolicyNo", "CustomerID", "ProductID"))
    policies = (current_rows(read_landing(spark, landing_dir, "raw_policy"), "PolicyNo")
                .select("PolicyNo", F.col("CustomerID").alias("policy_customer"),
                        F.col("ProductID").alias("policy_product"),
                        F.lit(True).alias("__known")))
    hot = hot_keys(raw_tx, "PolicyNo")
    joined = skew_safe_join(tx, policies, "PolicyNo", "left", hot=hot)
    cust_bad = F.col("CustomerID").isNull() | ~F.col("CustomerID").eqNullSafe(
        F.col("policy_customer"))
    prod_bad = F.col("ProductID").isNull() | ~F.col("ProductID").eqNullSafe(
        F.col("policy_product"))
    issue = F.when(F.col("__known").isNull(), "unknown_policy").otherwise(
        F.concat_ws(",", F.when(cust_bad, "customer_mismatch"),
                    F.when(prod_bad, "product_mismatch")))
    return (joined.withColumn("issue", issue).where(F.col("issue") != "")
            .select("TransactionID", "PolicyNo", "CustomerID", "ProductID",
                    "policy_customer", "policy_product", "issue"))
