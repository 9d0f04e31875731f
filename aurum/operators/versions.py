"""Record versions: the current row of each key, and version histories.

Landing tables receive a record several times: exact copies in the same
batch, and later versions.  The current version of a key is its row with the
latest ``LoadedAt``; rows sharing key and ``LoadedAt`` are copies, so any one
of them will do.

``current_rows`` is a window ``row_number() = 1`` per key.  Catalyst turns the
``= 1`` filter into a partial window-group limit that runs before the shuffle,
so each map task already drops superseded rows of keys it holds, and a key's
group is bounded by the versions of one record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aurum.functions.gold_rules import GOLD_SPECS, with_loaded_at
from aurum.sources.landing import read_landing


def current_rows(df: DataFrame, key: str | list[str], order_by: str = "LoadedAt") -> DataFrame:
    """The latest row of every key by ``order_by``."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(order_by).desc())
    return df.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


def rows_as_of(df: DataFrame, as_of, order_by: str = "LoadedAt") -> DataFrame:
    """Rows that had landed by ``as_of`` (a filter pushed into the scan)."""
    return df.where(F.col(order_by) <= F.lit(as_of))


def current_gold(spark: SparkSession, landing_dir: str, table: str) -> DataFrame:
    """Current version of every record of a gold table, cleaned, with LoadedAt."""
    spec = GOLD_SPECS[table]
    raw = read_landing(spark, landing_dir, spec.landing)
    return with_loaded_at(spec, current_rows(raw, spec.key))


def distinct_versions(df: DataFrame, key: str, order_by: str = "LoadedAt") -> DataFrame:
    """One row per (key, ``order_by``): copies of a version collapse to one."""
    return current_rows(df, [key, order_by], order_by)
