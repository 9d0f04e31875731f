"""Warehouse upkeep reports: file statistics and data-skipping checks.

``warehouse_file_stats`` lists file count, bytes and rows of every gold table
so small-file tables can be compacted.  ``data_skipping_check`` measures how
many files an equality filter on TransactionDate or CustomerID has to open
when the table lies in arrival order, and again after Z-order clustering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aurum.functions.gold_rules import TRANSACTION, with_loaded_at
from aurum.operators import maintenance as M
from aurum.plans.gold import GOLD_ORDER, build_warehouse, declare
from aurum.session import run_dir
from aurum.sources.landing import read_landing
from aurum.sources.warehouse import Warehouse

SKIPPING_COLUMNS = ("TransactionDate", "CustomerID")


def file_stats(wh: Warehouse, tables: tuple[str, ...] = GOLD_ORDER,
               schema: str = "gold") -> DataFrame:
    """Files, bytes and rows of each table's current version."""
    rows = []
    for name in tables:
        table = wh.table(f"{schema}.{name}")
        v = table.latest()
        rows.append((name, v.num_files, v.size_in_bytes, v.num_rows, v.size_in_bytes / v.num_files if v.num_files else None))
    return wh.spark.createDataFrame(
        rows, "table_name string, num_files bigint, size_in_bytes bigint, num_rows bigint, "
              "avg_file_bytes double")


def warehouse_file_stats(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Build the gold warehouse, then report each table's files, bytes and rows."""
    root = run_dir(spark, "file-stats")
    build_warehouse(spark, landing_dir, root)
    return file_stats(Warehouse(spark, root))


def skipping_report(table, versions: dict[str, int],
                    columns: tuple[str, ...] = SKIPPING_COLUMNS) -> DataFrame:
    rows = []
    for layout, version in versions.items():
        df = table.read_version(version)
        for column in columns:
            files_total, avg = M.file_skipping_stats(df, column)
            rows.append((layout, column, files_total, float(avg)))
    return table.spark.createDataFrame(
        rows, "layout string, filter_column string, files_total bigint, "
              "avg_files_matched double")


def data_skipping_check(spark: SparkSession, landing_dir: str, num_files: int = 16
                        ) -> DataFrame:
    """Files an equality filter opens, in arrival order and after Z-order.

    The 'before' layout is the gold transaction table written in LoadedAt
    order (a range partitioning on arrival time, as nightly appends leave it);
    'after' is the same rows Z-ordered by (TransactionDate, CustomerID) into
    the same number of files.
    """
    wh = Warehouse(spark, run_dir(spark, "skipping"))
    table = declare(wh, TRANSACTION)
    landing = read_landing(spark, landing_dir, TRANSACTION.landing)
    arrival = (with_loaded_at(TRANSACTION, landing)
               .repartitionByRange(num_files, "LoadedAt")
               .sortWithinPartitions("LoadedAt")
               .drop("LoadedAt"))
    before = table.write(arrival)
    M.zorder(table, list(SKIPPING_COLUMNS), num_files=before.num_files)
    after = table.latest()
    return skipping_report(table, {"before": before.version, "after": after.version})


def zorder_law_holds(df: DataFrame, columns: tuple[str, ...] = SKIPPING_COLUMNS) -> bool:
    """True when every column's mean matched files is below half the files."""
    for column in columns:
        total, avg = M.file_skipping_stats(df, column)
        if not avg < total / 2:
            return False
    return True


def rows_equal(a: DataFrame, b: DataFrame) -> bool:
    return M.same_rows(a.select(*sorted(a.columns)), b.select(*sorted(b.columns)))

