"""How far the sources of a language diverge in their vocabulary, and by which terms.

Every task folds whole documents into stripes: per language and term, in how many
documents the term occurs and how often in each source.  Stripes are merged in memory,
handed on when there are too many of them, and merged by key after one shuffle.  A merged
stripe holds all that is known of a term, so it gives the term's share of every divergence
at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aurum.llm.text_arrays import NO_LETTER, blocks, span_strings
from aurum.session import saved

BLOCK_BYTES = 1 << 22
HELD_ROWS = 1_000_000
PAIR_CELLS = 1 << 21
SCALE = 1_000_000_000
SMOOTHING = 5


def _counted(batch: pa.RecordBatch) -> Iterator[pa.Table]:
    """Per language, source and term of some documents: how many hold it, and how often it occurs."""
    groups: dict[tuple, int] = {}
    group = np.array([groups.setdefault(x, len(groups)) for x in zip(batch["lang"].to_pylist(), batch["source"].to_pylist())])
    langs, sources = (pa.array(x, pa.large_string()) for x in zip(*groups))
    for block in blocks(batch["text"], BLOCK_BYTES):
        block = block.lowered()
        starts, ends, first = block.words(NO_LETTER)
        terms = pc.dictionary_encode(span_strings(block.data, starts, ends))
        n = max(len(terms.dictionary), 1)
        doc = np.repeat(np.arange(block.n_docs), np.diff(first))
        key, times = np.unique(doc * n + terms.indices.to_numpy(), return_counts=True)
        key, where = np.unique(group[block.first_row + key // n] * n + key % n, return_inverse=True)
        yield pa.table({"lang": langs.take(pa.array(key // n)), "term": terms.dictionary.take(pa.array(key % n)),
                        "source": sources.take(pa.array(key // n)), "docs": np.bincount(where, minlength=len(key)),
                        "times": np.bincount(where, times, len(key)).astype(np.int64)})


def _stripes(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """One row for each language and term, with the counts of its sources in lists."""
    striped = table.group_by(["lang", "term"], use_threads=False).aggregate(
        [("source", "list"), ("docs", "list"), ("times", "list")]).rename_columns(["lang", "term", "source", "docs", "times"])
    types = [pa.string(), pa.string(), pa.list_(pa.string()), pa.list_(pa.int64()), pa.list_(pa.int64())]
    yield from striped.cast(pa.schema(list(zip(striped.column_names, types)))).to_batches(max_chunksize=20_000)


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.Table] = []

    def merged() -> pa.Table:
        return pa.concat_tables(held).group_by(["lang", "term", "source"], use_threads=False).aggregate(
            [("docs", "sum"), ("times", "sum")]).rename_columns(["lang", "term", "source", "docs", "times"])

    for batch in batches:
        for table in _counted(batch) if len(batch) else ():
            held.append(table)
            if sum(map(len, held)) > HELD_ROWS:
                held = [merged()]
                if len(held[0]) > HELD_ROWS // 2:  # mostly rare terms: hand them on and begin anew
                    yield from _stripes(held.pop())
    if held:
        yield from _stripes(merged())


def term_stripes(docs: DataFrame, min_docs: int) -> DataFrame:
    """Per language and term with at least ``min_docs`` documents: ``counts``, how often each source has it."""
    parts = docs.mapInArrow(_fold, "lang string, term string, source array<string>, docs array<long>, times array<long>")
    flat = parts.repartition("lang", "term").select("lang", "term", F.inline(F.arrays_zip("source", "docs", "times")))
    return (flat.groupBy("lang", "term", "source").agg(F.sum("docs").alias("docs"), F.sum("times").alias("times"))
            .groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "times")).alias("counts"))
            .where(F.col("docs") >= min_docs))


def _share(times: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term in billionths, at least 1; exact for counts of any size."""
    above = (times + SMOOTHING).cast("decimal(25,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.call_function("div", above, (total + SMOOTHING * terms).cast("decimal(25,0)")) + 1


def _shares(times: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """The same for arrays, by long division in three steps, as the product might not fit 64 bits."""
    below = total + SMOOTHING * terms
    whole, rest = np.divmod(times + SMOOTHING, below)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, below)
        whole = whole * 1000 + digits
    return whole + 1


def _pair_sums(totals: dict[str, tuple[list[str], np.ndarray, int]], rows_at_once: int):
    """Sum the differences between sources over stripes; ``part`` tells which sources stand on the left."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, sums = None, np.zeros((0, 0), np.int64)

        def done() -> Iterator[pa.RecordBatch]:
            if now is not None:
                lang, part = now
                names = totals[lang][0]
                left, right = np.nonzero(np.arange(len(sums))[:, None] + part * rows_at_once != np.arange(len(names)))
                names = pa.array(names, pa.string())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(left), pa.string()), names.take(pa.array(left + part * rows_at_once)),
                     names.take(pa.array(right)), pa.array(sums[left, right])], ["lang", "source", "item", "value"])

        for batch in batches:
            keys = list(zip(batch["lang"].to_pylist(), batch["part"].to_pylist()))
            borders = [i for i, key in enumerate(keys) if not i or key != keys[i - 1]]
            for a, b in zip(borders, [*borders[1:], len(keys)]):
                names, total, terms = totals[keys[a][0]]
                first = keys[a][1] * rows_at_once
                if keys[a] != now:
                    yield from done()
                    now, sums = keys[a], np.zeros((min(rows_at_once, len(names) - first), len(names)), np.int64)
                step = max(1, PAIR_CELLS // len(names))
                for c in range(a, b, step):
                    counts = batch["counts"].slice(c, min(step, b - c))
                    flat = counts.flatten()
                    times = np.zeros((len(counts), len(names)), np.int64)
                    times[pc.list_parent_indices(counts).to_numpy(),
                          pc.index_in(flat.field("source"), pa.array(names, pa.string())).to_numpy()] = flat.field("times").to_numpy()
                    shares = _shares(times, total, terms)
                    for i in range(len(sums)):
                        sums[i] += np.abs(shares - shares[:, first + i, None]).sum(axis=0)
        yield from done()
    return add


def source_divergence(docs: DataFrame, min_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """Divergence between the sources of each language, and the terms that mark each source.

    ``docs`` needs ``text``, ``lang`` and ``source``; nulls read as empty strings and other columns
    are ignored.  Terms are runs of letters and non-ASCII characters, with A-Z in lower case; those
    in at least ``min_docs`` documents of a language count there.  A source's share of a term is
    smoothed and given in billionths.

    Returns lang, source, part, item, value and rank.  Part ``pair`` has every other source of the
    language with the sum of the differences over all terms; part ``term`` the ``top_terms`` terms
    that are more frequent in the source than in the whole language.  Ties rank by item.  Repeated
    rows count as often as they occur.  A language without terms has pairs of value 0, and an empty
    table gives an empty table.
    """
    docs = docs.select("text", *(F.coalesce(x, F.lit("")).alias(x) for x in ("lang", "source")))
    stripes = saved(term_stripes(docs, min_docs), "term-stripes")
    counts = stripes.select("lang", "term", F.inline("counts"))
    groups = saved(docs.select("lang", "source").distinct()
                   .join(counts.groupBy("lang", "source").agg(F.sum("times").alias("total")), ["lang", "source"], "left")
                   .join(stripes.groupBy("lang").agg(F.count(F.lit(1)).alias("terms")), "lang", "left")
                   .fillna(0, ["total", "terms"]), "source-totals")

    everywhere = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"))
    in_lang = F.aggregate("counts", F.lit(0).cast("long"), lambda so_far, x: so_far + x["times"])
    marked = (stripes.select("lang", "term", in_lang.alias("lang_times"), F.inline("counts"))
              .join(groups, ["lang", "source"]).join(everywhere, "lang")
              .withColumn("value", _share(F.col("times"), F.col("total"), F.col("terms"))
                          - _share(F.col("lang_times"), F.col("lang_total"), F.col("terms")))
              .where("value > 0").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value"))

    totals: dict[str, tuple] = {}  # as many entries as sources; the result has a row for each two of a language
    for row in groups.orderBy("lang", "source").collect():
        names, total, _ = totals.setdefault(row.lang, ([], [], row.terms))
        names.append(row.source)
        total.append(row.total)
    totals = {lang: (names, np.array(total), terms) for lang, (names, total, terms) in totals.items()}
    most = max((len(names) for names, _, _ in totals.values()), default=1)
    rows_at_once = max(1, PAIR_CELLS // most)
    sums = (stripes.select("lang", "counts", F.explode(F.sequence(F.lit(0), F.lit((most - 1) // rows_at_once))).alias("part"))
            .join(groups.groupBy("lang").agg(F.count(F.lit(1)).alias("n")), "lang")
            .where(F.col("part") * rows_at_once < F.col("n")).select("lang", "part", "counts")
            .sortWithinPartitions("lang", "part")
            .mapInArrow(_pair_sums(totals, rows_at_once), "lang string, source string, item string, value long"))
    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source != item")
    pairs = (pairs.withColumn("value", F.lit(0).cast("long")).unionByName(sums).groupBy("lang", "source", "item")
             .agg(F.sum("value").alias("value")).select("lang", "source", F.lit("pair").alias("part"), "item", "value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(marked.withColumn("rank", rank).where(F.col("rank") <= top_terms))


def documents_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The divergence of all sources of ``documents``."""
    return source_divergence(spark.read.parquet(f"{data_dir}/documents.parquet"))
