"""The nine gold loads and the warehouse build.

Each load declares its table (create if absent, or replace), cleans the
landing table with the rules of its ``GoldSpec`` in one projection, overwrites
the table under the spec's schema mode, and reads the table back.  A load is a
single scan-project-write stage: no shuffle, no Python evaluation.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession

from aurum.functions.gold_rules import GOLD_SPECS, GoldSpec, gold_frame
from aurum.operators.versions import current_gold
from aurum.session import hadoop_fs, run_dir
from aurum.sources.landing import landing_path, read_landing, read_landing_csv
from aurum.sources.warehouse import Warehouse

GOLD_ORDER = ("customer", "agent", "product", "date_dim", "policy", "claim", "incident",
              "renewal", "transaction")


def declare(wh: Warehouse, spec: GoldSpec, schema: str = "gold"):
    """Create the namespace and declare the table as its spec says."""
    wh.create_namespace(schema)
    table = wh.table(f"{schema}.{spec.table}")
    if spec.create == "replace":
        table.replace(spec.initial_schema or spec.schema)
    else:
        table.create(spec.schema)
    return table


def load_gold(wh: Warehouse, spec: GoldSpec, landing: DataFrame, schema: str = "gold",
              parameters: dict | None = None) -> DataFrame:
    """Declare, clean, overwrite and read back one gold table."""
    table = declare(wh, spec, schema)
    table.overwrite(gold_frame(spec, landing), mode=spec.write_mode, parameters=parameters)
    return table.read()


def load_gold_from_dir(spark: SparkSession, landing_dir: str, root: str, table: str) -> DataFrame:
    spec = GOLD_SPECS[table]
    wh = Warehouse(spark, root)
    return load_gold(wh, spec, read_landing(spark, landing_dir, spec.landing))


def load_gold_from_csv(spark: SparkSession, csv_path: str, root: str, table: str, multiline: bool = False) -> DataFrame:
    """Load one gold table from a headered landing CSV (every column text); see ``read_landing_csv``."""
    spec = GOLD_SPECS[table]
    return load_gold(Warehouse(spark, root), spec, read_landing_csv(spark, csv_path, multiline))


def _fresh_load(spark: SparkSession, landing_dir: str, table: str) -> DataFrame:
    return load_gold_from_dir(spark, landing_dir, run_dir(spark, f"gold-{table}"), table)


def gold_customer_load(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Clean raw_customer into the typed gold customer table."""
    return _fresh_load(spark, landing_dir, "customer")


def gold_agent_load(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Clean raw_agent into the typed gold agent table."""
    return _fresh_load(spark, landing_dir, "agent")


def gold_product_load(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Clean raw_product into the typed gold product table."""
    return _fresh_load(spark, landing_dir, "product")


def gold_date_dim_load(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Load the calendar extract as the gold date dimension."""
    return _fresh_load(spark, landing_dir, "date_dim")


def gold_policy_load(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Replace the gold policy table with cleaned raw_policy rows."""
    return _fresh_load(spark, landing_dir, "policy")


def gold_claim_load(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Clean raw_claim into gold claim, keeping the raw amount text (schema merge)."""
    return _fresh_load(spark, landing_dir, "claim")


def gold_incident_load(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Clean raw_incident into the gold incident table."""
    return _fresh_load(spark, landing_dir, "incident")


def gold_renewal_load(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Clean raw_renewal into the gold renewal table."""
    return _fresh_load(spark, landing_dir, "renewal")


def gold_transaction_load(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Replace gold transaction with eight typed columns (Amount becomes double)."""
    return _fresh_load(spark, landing_dir, "transaction")


def landing_fingerprint(spark: SparkSession, path: str) -> str:
    """Identity of a landing input: its files' names, sizes and change times."""
    fs, p = hadoop_fs(spark, path)
    items = []
    if fs.exists(p):
        it = fs.listFiles(p, True)
        while it.hasNext():
            s = it.next()
            items.append((s.getPath().toString(), int(s.getLen()), int(s.getModificationTime())))
    return hashlib.sha256(json.dumps(sorted(items)).encode()).hexdigest()


def build_warehouse(spark: SparkSession, landing_dir: str, root: str,
                    tables: tuple[str, ...] = GOLD_ORDER, schema: str = "gold") -> DataFrame:
    """Build every gold table; rerunning resumes and skips finished tables.

    A table whose latest version was loaded from the same landing input (same
    fingerprint) is already complete and is left as it is, so a rerun after a
    stop only builds what is missing, and a rerun on unchanged input changes
    nothing.  Loads are independent: a failing table is reported after the
    others have been built.
    """
    wh = Warehouse(spark, root)
    wh.create_namespace(schema)
    stats, errors = [], {}
    for name in tables:
        spec = GOLD_SPECS[name]
        table = wh.table(f"{schema}.{name}")
        fp = landing_fingerprint(spark, landing_path(landing_dir, spec.landing))
        try:
            done = table.exists() and table.latest().parameters.get("source") == fp
            if not done:
                load_gold(wh, spec, read_landing(spark, landing_dir, spec.landing), schema,
                          parameters={"source": fp})
            latest = table.refresh().latest()
            stats.append((name, latest.num_rows, len(latest.schema.fields)))
        except Exception as exc:  # keep building the other tables
            errors[name] = exc
    if errors:
        raise RuntimeError("gold tables failed: " + ", ".join(
            f"{k}: {v}" for k, v in errors.items()))
    return spark.createDataFrame(stats, "table_name string, row_count bigint, column_count int")


def gold_warehouse_build(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Build all nine gold tables in a fresh warehouse and report their sizes."""
    return build_warehouse(spark, landing_dir, run_dir(spark, "gold-warehouse"))


def publish_current(wh: Warehouse, landing_dir: str, schema: str = "gold_current") -> None:
    """Write every gold table with each record once, under the same names in ``schema``."""
    wh.create_namespace(schema)
    for name in GOLD_ORDER:
        spec = GOLD_SPECS[name]
        if spec.landing == "raw_date":  # the calendar has no versions, only repeated rows
            rows = gold_frame(spec, read_landing(wh.spark, landing_dir, spec.landing)).distinct()
        else:
            rows = current_gold(wh.spark, landing_dir, name).select(*spec.columns)
        wh.table(f"{schema}.{name}").overwrite(rows, mode="replace")


def current_schema_build(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Build schemas gold and gold_current, and count each one's tables by their bare names."""
    wh = Warehouse(spark, run_dir(spark, "two-schemas"))
    build_warehouse(spark, landing_dir, wh.root)
    publish_current(wh, landing_dir)
    before, counts = spark.catalog.currentDatabase(), []
    for schema in ("gold", "gold_current"):
        wh.use_namespace(schema)
        counts.append(spark.sql(" UNION ALL ".join(
            f"SELECT '{schema}' AS schema_name, '{name}' AS table_name, count(*) AS row_count FROM `{name}`"
            for name in GOLD_ORDER)))
    spark.catalog.setCurrentDatabase(before)
    return counts[0].unionByName(counts[1])
