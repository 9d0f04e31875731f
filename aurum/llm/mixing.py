"""Sample documents so that the mix of sources, languages and topics meets given shares.

Tokens are counted per cell (a source in a language on a topic).  Raking then
scales the cells until the shares of every dimension match their targets at the
same time: each step scales the cells of one dimension's values to the targets of
that dimension, and the steps repeat until nothing moves.

With a retention, the sample holds that part of all tokens.  No cell can give more
than it has, so values too small for their target are kept whole, and the others
share what is left in the proportions of their targets.  A small source thus never
decides how much of the large ones stays.  Without a retention the targets are met
as they are, by as large a sample as the scarcest cell allows.

Only DataFrame functions are used.  The cells are few (one row for each
combination that occurs), so the steps run in a single partition.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aurum.session import saved

DIMENSIONS = ("source", "lang", "topic")
#: Target shares are the present ones to this power, made to add up to one.
TEMPER = {"source": 0.9, "lang": 0.95, "topic": 1.0}
#: Part of all tokens that a sample with these targets holds.
RETENTION = 0.9
STEPS_PER_JOB = 4
#: Raking ends here at the latest and tells the gap that remains.
MOST_STEPS = 200
TOLERANCE = 1e-6
#: The room of a cell that may grow without limit.
ENDLESS = 1e290

log = logging.getLogger(__name__)


def topic_of(text: Column) -> Column:
    """A coarse topic, by what a text holds."""
    return (F.when(text.contains(" | "), "table").when(text.contains("icense"), "licence")
            .when(text.contains("@"), "contact").when(text.contains(" = "), "settings").otherwise("prose"))


def tempered_targets(cells: DataFrame, powers: dict[str, float]) -> dict[str, DataFrame]:
    """Per dimension a frame (value, target): present token shares to a power, not yet adding up to one."""
    return {name: cells.groupBy(F.col(name).alias("value")).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("target"))
            for name, power in powers.items()}


def _filling(goal: Column, group: list[str], order: list[str]) -> Column:
    """The factor f for which least(room, f * weight) adds up to ``goal`` in each group.

    Rows fill up in the order of room / weight.  With the first i of them full, f would be
    what is left of the goal over the weight of the others; the greatest of these is f.
    """
    within, full_at = Window.partitionBy(*(group or [F.lit(1)])), F.try_divide("room", "weight")
    so_far = within.orderBy(full_at.asc(), *(F.col(x).asc() for x in order))
    from_here = within.orderBy(full_at.desc(), *(F.col(x).desc() for x in order))
    full = F.sum(F.when(F.col("weight") > 0, F.col("room"))).over(so_far.rowsBetween(Window.unboundedPreceding, -1))
    others = F.sum("weight").over(from_here.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return F.try_divide(goal - F.coalesce(full, F.lit(0.0)), others)


def _filled(rows: DataFrame, goal: Column, group: list[str], order: list[str]) -> DataFrame:
    """``rows`` with ``weight`` scaled so that least(room, weight) adds up to ``goal`` in each group."""
    most = F.max("factor").over(Window.partitionBy(*(group or [F.lit(1)])))
    return (rows.withColumn("factor", _filling(goal, group, order)).withColumn("factor", F.coalesce(most, F.lit(0.0)))
            .withColumn("weight", F.least(F.col("weight") * F.greatest("factor", F.lit(0.0)), F.lit(ENDLESS))).drop("factor"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], retention: float | None = None) -> DataFrame:
    """``cells`` with ``share``, whose sums over each dimension meet that dimension's targets, and ``gap``.

    ``cells`` holds a column for each dimension and ``tokens`` (above 0); each of
    ``targets`` holds (value, target).  Targets need not add up to one; a value without
    a target gets nothing, and targets of values that do not occur are left out.

    Shares add up to one.  With ``retention`` they add up to that part of the tokens that
    have targets, and no cell's share exceeds its part of all tokens: values that hold less
    than their target are kept whole.  ``gap`` is how far the worst value is off what it can
    reach.  It is above ``TOLERANCE`` if targets contradict each other, or after ``MOST_STEPS``.

    A contradiction is proven as follows.  If some shares x* met all targets, each step would
    bring the cells closer to x*, in relative entropy by half the square of what it moves.  A
    sweep can gain no more than sum((x* - share) * growth), with growth the change in log(weight)
    and x* between 0 and the room.  Where that is less than the gap calls for, there is no x*.
    """
    for name, target in targets.items():
        cells = cells.join(target.select(F.col("value").alias(name), F.col("target").alias(f"to_{name}")), name, "left")
    everything, names = Window.partitionBy(F.lit(1)), list(targets)
    wanted = F.lit(True)
    for name in names:
        wanted &= F.coalesce(F.col(f"to_{name}") > 0, F.lit(False))
    part = F.col("tokens") / F.sum("tokens").over(everything)
    cells = saved(cells.coalesce(1).withColumn("weight", F.when(wanted, part).otherwise(0.0)).withColumn(
        "room", F.when(~wanted, 0.0).otherwise(F.lit(ENDLESS / 1e9) if retention is None else F.col("weight"))), "cells")
    total = F.lit(1.0) if retention is None else F.sum("all_room").over(everything) * retention
    for name in names:
        values = cells.coalesce(1).groupBy(name).agg(
            F.coalesce(F.first(f"to_{name}"), F.lit(0.0)).alias("weight"), F.sum("room").alias("room"))
        values = values.withColumn("all_room", F.col("room")).withColumn("total", total)
        values = _filled(values, F.col("total"), [], [name]).select(name, F.least("room", "weight").alias(f"to_{name}"))
        cells = cells.drop(f"to_{name}").join(values, name)
    cells = saved(cells.coalesce(1), "cells")
    order = [x for x in DIMENSIONS if x in cells.columns]
    for _ in range(0, MOST_STEPS, STEPS_PER_JOB):
        cells = cells.coalesce(1)
        for _ in range(STEPS_PER_JOB):
            cells = cells.withColumns({"before": F.col("weight"), "held": F.least("room", "weight")})
            for name in names:
                cells = _filled(cells, F.col(f"to_{name}"), [name], order)
        cells = saved(cells, "cells")
        shares = cells.withColumn("share", F.least("room", "weight"))
        gaps = [F.abs(F.sum("share").over(Window.partitionBy(name)) - F.col(f"to_{name}")) for name in names]
        growth = F.when((F.col("before") > 0) & (F.col("weight") > 0), F.ln("weight") - F.ln("before")).otherwise(0.0)
        gain = F.greatest((F.least("room", F.lit(1.0)) - F.col("held")) * growth, -F.col("held") * growth)
        last = shares.coalesce(1).select(F.greatest(F.lit(0.0), *gaps).alias("gap"), gain.alias("gain")).agg(
            F.max("gap").alias("gap"), F.sum("gain").alias("gain")).first()
        off = last.gap or 0.0
        if off <= TOLERANCE or last.gain < off * off / (2 * len(names)):
            break
    if off > TOLERANCE:
        log.warning("A share of %s stays %.6f off its target", ", ".join(names), off)
    return shares.drop("room", "weight", "before", "held", *(f"to_{name}" for name in names)).withColumn("gap", F.lit(off))


def _with_shares(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """``cells`` with ``shares``: per dimension the share asked for its value and the one the sample reaches."""
    everything, report = Window.partitionBy(F.lit(1)), []
    for name in DIMENSIONS:
        reached = F.try_divide(F.sum("share").over(Window.partitionBy(name)), F.sum("share").over(everything))
        asked = F.lit(None).cast("double")
        if name in targets:
            present = cells.select(F.col(name).alias("value")).distinct().join(targets[name], "value", "left")
            present = present.coalesce(1).select(F.col("value").alias(name), F.coalesce(F.try_divide(
                "target", F.sum("target").over(everything)), F.lit(0.0)).alias(f"asked_{name}"))
            cells, asked = cells.join(present, name), F.col(f"asked_{name}")
        report.append(F.struct(asked.alias("asked"), reached.alias("reached")).alias(name))
    return cells.coalesce(1).withColumn("shares", F.struct(*report))


def mix_documents(docs: DataFrame, targets: dict[str, DataFrame] | None = None, seed: int = 5,
                  retention: float | None = None) -> DataFrame:
    """``docs`` with ``topic``, ``probability``, ``kept`` and ``shares``.

    Needs doc_id, text, source and lang; others pass through, save those with the names
    added.  A null source or language is a value of its own ("").  Texts without words
    weigh nothing and share the fate of their cell; a cell of only such texts is kept.
    The draw depends on ``seed`` and ``doc_id`` (on the text where that is null), so it
    can be repeated.  An empty table gives an empty table.

    ``retention`` is the part of all tokens to keep, ``RETENTION`` if no targets are given
    either; see ``rake``.  ``shares`` tells for the document's source, language and topic the
    share of tokens asked for and the one reached; it is null in a cell without words.
    """
    if targets is None and retention is None:
        retention = RETENTION
    docs = docs.drop("topic", "probability", "kept", "shares").withColumn("topic", topic_of(F.coalesce("text", F.lit(""))))
    keys = {f"in_{name}": F.coalesce(F.col(name).cast("string"), F.lit("")) for name in DIMENSIONS}
    cells = (docs.groupBy(*(column.alias(name) for name, column in zip(DIMENSIONS, keys.values())))
             .agg(F.sum(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))).alias("tokens")).where("tokens > 0"))
    cells = saved(cells, "cells")
    targets = targets or tempered_targets(cells, TEMPER)
    ratio, everything = F.col("share") / F.col("tokens"), Window.partitionBy(F.lit(1))
    whole = F.max(ratio).over(everything) if retention is None else 1 / F.sum("tokens").over(everything)
    weights = (_with_shares(rake(cells, targets, retention), targets)
               .withColumn("probability", F.least(F.coalesce(F.try_divide(ratio, whole), F.lit(0.0)), F.lit(1.0)))
               .select(*(F.col(name).alias(f"in_{name}") for name in DIMENSIONS), "probability", "shares"))
    draw = F.pmod(F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text")), F.lit(seed)), F.lit(1 << 52))
    return (docs.withColumns(keys).join(saved(weights, "weights"), list(keys), "left").drop(*keys)
            .withColumn("probability", F.coalesce("probability", F.lit(1.0)))
            .withColumn("kept", draw / float(1 << 52) < F.col("probability")))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic, probability, draw and shares reached of every document in ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source", "lang")
    return mix_documents(docs).select("doc_id", "source", "lang", "topic", "probability", "kept", "shares")
