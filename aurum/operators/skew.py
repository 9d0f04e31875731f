"""Skew-aware joins and ranks.

A single key may carry a large share of a table (one fleet account pays a
tenth of all premiums).  A plain shuffle join sends all of that key's rows to
one task.  ``skew_safe_join`` finds such hot keys from a seeded sample, joins
their rows against a broadcast of the matching dimension rows (bounded: one
row per hot key, and hot keys are few by definition), and joins every other
row with an ordinary shuffle join.  Both halves are exact; the split only
changes where the work runs.

``rank_within`` ranks rows inside groups without putting a whole group in one
task: rows are cut into pieces by value, ranked inside each piece, and shifted
by the number of same-group rows in earlier pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hot_keys(df: DataFrame, key: str, min_share: float = 0.01,
             sample_fraction: float = 0.05, seed: int = 7) -> list:
    """Keys holding at least ``min_share`` of rows, estimated from a sample.

    At most ``1 / min_share`` keys can qualify; the list only routes rows, so an
    estimate cannot change results.
    """
    sample = (df.select(key).where(F.col(key).isNotNull())
              .sample(withReplacement=False, fraction=sample_fraction, seed=seed))
    total = sample.count()
    if total == 0:
        return []
    counts = (sample.groupBy(key).count().where(F.col("count") >= F.lit(total * min_share)))
    return [r[key] for r in counts.collect()]


def skew_safe_join(big: DataFrame, small: DataFrame, key: str, how: str = "left",
                   hot: list | None = None) -> DataFrame:
    """``big.join(small, key, how)`` with hot keys of ``big`` joined by broadcast.

    ``small`` must hold at most one row per key (a dimension), which bounds
    the broadcast side by the number of hot keys.
    """
    if how not in ("left", "inner"):
        raise ValueError("skew_safe_join supports left and inner joins")
    hot = hot if hot is not None else hot_keys(big, key)
    if not hot:
        return big.join(small, key, how)
    is_hot = F.col(key).isin(hot)
    cold_rows = big.where(F.col(key).isNull() | ~is_hot)
    hot_rows = big.where(is_hot)
    cold = cold_rows.join(small.where(~is_hot), key, how)
    warm = hot_rows.join(F.broadcast(small.where(is_hot)), key, how)
    return cold.unionByName(warm)


def _piece_of(value: Column, cuts: list[float]) -> Column:
    """How many of the sorted ``cuts`` are at or below ``value``, as a binary search."""
    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(value < F.lit(cuts[middle]), search(low, middle)).otherwise(search(middle + 1, high))
    return F.when(value.isNull(), F.lit(-1)).otherwise(search(0, len(cuts)))


def rank_within(df: DataFrame, group: str, value: str, descending: bool = True,
                name: str = "rank", pieces: int | None = None) -> DataFrame:
    """SQL ``rank()`` of a numeric ``value`` within ``group``, nulls last, without one task per group.

    Approximate quantiles of ``value`` cut all rows into pieces.  They are taken
    once, so a row's piece depends on its value alone.  A row's rank is its rank
    inside its piece plus the rows of its group in the pieces before.  NULL groups
    form a group.
    """
    n = pieces or min(256, 2 * df.sparkSession.sparkContext.defaultParallelism)
    wanted = [k / n for k in range(1, n)]
    found = df.select(F.col(value).cast("double").alias("v")).approxQuantile("v", wanted, 0.25 / n)
    piece = _piece_of(F.col(value).cast("double"), sorted(set(found)))
    order: Column = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    parted = df.withColumn("__piece", piece)
    local = parted.withColumn(
        "__local", F.rank().over(Window.partitionBy("__piece", group).orderBy(order)))
    sizes = parted.groupBy("__piece", group).agg(F.count(F.lit(1)).alias("__n"))
    place = F.when(F.col("__piece") < 0, F.lit(1 << 30)).otherwise(
        -F.col("__piece") if descending else F.col("__piece"))
    before = sizes.withColumn(
        "__offset",
        F.coalesce(F.sum("__n").over(
            Window.partitionBy(group).orderBy(place)
            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("__n")
    cond = (local["__piece"] == before["__piece"]) & local[group].eqNullSafe(before[group])
    return (local.join(before, cond, "inner")
            .select(*[local[c] for c in df.columns],
                    (local["__local"] + before["__offset"]).cast("int").alias(name)))
