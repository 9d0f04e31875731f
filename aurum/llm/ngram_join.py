"""Group documents whose sets of five-word shingles are nearly the same.

Two documents link when the Jaccard similarity of their sets reaches a threshold
``t``.  All shingles have one global order.  If x and y link, the first
``|x| - ceil(t|x|) + k`` shingles of x and the same prefix of y share at least k
shingles, for every k.  The join uses that with a k of each document's own:

1. A sketch (at most ``MOST_COUNTERS`` bytes) estimates how common each shingle is.
   Common shingles go last in the order.  A document whose prefix still holds
   common shingles would meet many candidates, so its prefix is lengthened and
   it must share more of it ("level" below).
2. Each prefix shingle held by two documents or more names its smallest holder as
   leader.  A document votes for the leaders of its shingles.  Documents that
   link agree on at least k votes, so each may leave out its weakest leaders with
   up to (k - 1) / 2 votes together: at least one common leader remains.
3. The documents of a leader are compared exactly, on whole sets.  What comes out
   is a spanning forest of the links, so a group of n copies gives n - 1 rows.
   A large group is cut into blocks, and each pair of blocks is a task of its own.
4. Connected components of the links are the classes.

Documents with equal sets count as one throughout.  Sets are compared by 64-bit
hashes of shingles.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aurum.llm.array_sums import summed
from aurum.llm.text_arrays import blocks, mix, shingle_hashes
from aurum.operators.graph import component_labels
from aurum.session import saved

BYTES_PER_COUNTER = 96
MOST_COUNTERS = 1 << 24
BLOCK_SHINGLES = 2_000_000
BROADCAST_ROWS = 500_000


def _sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct shingle hashes of every text."""
    for block in blocks(column):
        hashes, first = shingle_hashes(block.lowered(), size)
        for i in range(block.n_docs):
            part = np.sort(hashes[first[i]:first[i + 1]])
            new = np.ones(len(part), dtype=bool)
            new[1:] = part[1:] != part[:-1]
            yield block.first_row + i, part[new]


def set_digest(shingles: np.ndarray) -> int:
    """A signed 64-bit digest of a set of hashes."""
    total = mix(shingles).sum(dtype=np.uint64)[None] + np.uint64(len(shingles))
    return int(mix(total).view(np.int64)[0])


def _count_shingles(size: int):
    def count(batch: pa.RecordBatch, counts: np.ndarray) -> None:
        for block in blocks(batch["text"]):
            hashes, _ = shingle_hashes(block.lowered(), size)
            np.add.at(counts, (hashes % np.uint64(len(counts))).astype(np.int64), 1)
    return count


def _commonness(docs: DataFrame, size: int) -> np.ndarray:
    """Per counter, how far the count of its shingles lies above the usual, in quarters of a doubling."""
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    counters = min(max(1 << 16, n_bytes // BYTES_PER_COUNTER // 64 * 64), MOST_COUNTERS)
    counts = summed(docs.select("text"), _count_shingles(size), counters)
    sizes = (np.log2(np.maximum(counts, 1)) * 4).astype(np.int16)
    return np.clip(sizes - int(np.median(sizes)) - 2, 0, 255).astype(np.uint8)


def _prefixes(common, size: int, percent: int):
    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        above = common.value
        for batch in batches:
            digests, sizes, levels, tokens = [], [], [], []
            for _, part in _sets(batch["text"], size):
                n = len(part)
                rank = above[(part % np.uint64(len(above))).astype(np.int64)]
                order = np.lexsort((part, rank)) if rank.any() else np.arange(n)
                base = n + percent * n // -100
                costly = int(np.count_nonzero(rank[order[:base + 1]]))
                level = min(1 + n // 40 + 2 * costly, 1 + n // 5, n)
                digests.append(set_digest(part) if n else None)
                sizes.append(n)
                levels.append(level)
                tokens.append(part[order[:base + level]].view(np.int64))
            offsets = np.cumsum([0, *map(len, tokens)]).astype(np.int32)
            flat = np.concatenate([*tokens, np.zeros(0, np.int64)])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(digests, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(levels, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))],
                ["doc_id", "node", "n_shingles", "level", "prefix"])
    return prefixes


def _ballots(sets: DataFrame) -> DataFrame:
    """(node, leader, n): each distinct set, a leader it must be compared under, and its size."""
    posted = sets.where("node is not null").select("node", "level", F.explode("prefix").alias("token"))
    leaders = (posted.groupBy("token")
               .agg(F.min("node").alias("leader"), F.max("node").alias("last"), F.min("level").alias("least"))
               .where("leader < last").drop("last"))
    votes = (posted.drop("level").join(leaders, "token").groupBy("node", "leader")
             .agg(F.count(F.lit(1)).alias("votes"), F.min("least").alias("least")))
    so_far = Window.partitionBy("node").orderBy("votes", "leader")
    sizes = sets.groupBy("node").agg(F.first("n_shingles").alias("n"))
    return (votes.withColumns({"weak": F.sum("votes").over(so_far), "shared": F.min("least").over(so_far)})
            .where("2 * weak > shared - 1").join(sizes, "node").select("node", "leader", "n"))


def _with_partner(ballots: DataFrame, percent: int) -> DataFrame:
    """Ballots whose leader has another document of a size that can link."""
    band = F.floor(F.log("n") / F.lit(float(np.log(100 / percent)) * 1.0000001))
    cells = ballots.withColumn("cell", F.explode(F.array(band, band + 1)))
    full = cells.groupBy("leader", "cell").agg(F.count(F.lit(1)).alias("held")).where("held > 1").drop("held")
    return cells.join(full, ["leader", "cell"]).select("node", "leader", "n").distinct()


def linked_in_group(nodes: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the links among some sets, as pairs of nodes."""
    n = np.array([len(x) for x in sets], np.int64)
    starts = np.concatenate([[0], np.cumsum(n)[:-1]])
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    held = np.zeros(int(flat.max()) + 1 if len(flat) else 1, dtype=np.uint8)
    members = [flat[a:a + k] for a, k in zip(starts, n)]
    open_, found, queue = np.argsort(-n, kind="stable"), [], []
    while len(open_) or queue:
        if not queue:
            queue, open_ = [int(open_[0])], open_[1:]
        i = queue.pop()
        fit = open_[(100 * n[open_] >= percent * n[i]) & (percent * n[open_] <= 100 * n[i])]
        if not len(fit):
            continue
        held[members[i]] = 1
        edges = np.concatenate([[0], np.cumsum(n[fit])[:-1]])
        both = np.add.reduceat(held[np.concatenate([members[j] for j in fit])], edges, dtype=np.int64)
        held[members[i]] = 0
        near = fit[100 * both >= percent * (n[i] + n[fit] - both)]
        found += [(int(nodes[i]), int(nodes[j])) for j in near]
        queue += near.tolist()
        open_ = open_[~np.isin(open_, near)]
    return found


def _squeeze(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress texts before they travel, since a document may go to several groups."""
    for batch in batches:
        texts = pa.array([zlib.compress((x.as_py() or "").encode(), 2) for x in batch["text"]], pa.binary())
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], batch.schema.names)


def _compare(size: int, percent: int):
    def compare(table: pa.Table) -> pa.Table:
        unique: dict[int, np.ndarray] = {}
        wanted = table["node"].to_pylist()
        for row, shingles in _sets(pa.array([zlib.decompress(x.as_py()).decode() for x in table["text"]], pa.large_string()), size):
            if set_digest(shingles) == wanted[row]:
                unique[wanted[row]] = shingles
        pairs = linked_in_group(np.array(list(unique), np.int64), list(unique.values()), percent) if unique else []
        return pa.table({"a": pa.array([a for a, _ in pairs], pa.int64()),
                         "b": pa.array([b for _, b in pairs], pa.int64())})
    return compare


def near_duplicate_classes(docs: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """Per document: doc_id, n_shingles (its set's size) and component_id (its class).

    ``docs`` needs ``doc_id`` (a whole number) and ``text``; other columns are ignored.
    Words are runs of anything but ASCII white space, with A-Z in lower case.  A text
    of fewer than ``size`` words is one shingle; a null text or one without words has
    an empty set and links with nothing.  ``component_id`` is the smallest ``doc_id``
    that links lead to.  Rows with a repeated ``doc_id`` each get their row; rows with
    a null one only join the class of an equal set.  An empty table gives an empty table.
    """
    docs = docs.select("doc_id", "text")
    common = docs.sparkSession.sparkContext.broadcast(_commonness(docs, size))
    kind = docs.schema["doc_id"].dataType.simpleString()
    sets = saved(docs.mapInArrow(_prefixes(common, size, percent),
                                 f"doc_id {kind}, node long, n_shingles long, level long, prefix array<long>"),
                 "shingle-prefixes")
    groups = _with_partner(_ballots(sets), percent)
    blocks_of = groups.groupBy("leader").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    pair = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                       lambda other: F.struct(F.least(block, other).alias("p"), F.greatest(block, other).alias("q")))
    owners = sets.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    tasks = saved(groups.join(blocks_of, "leader").select("node", "leader", F.explode(pair).alias("part"))
                  .join(owners, "node").select("doc_id", "node", "leader", "part.p", "part.q"), "comparisons")
    if tasks.count() <= BROADCAST_ROWS:
        tasks = F.broadcast(tasks)
    links = (docs.join(tasks, "doc_id").select("leader", "p", "q", "node", "text")
             .mapInArrow(_squeeze, "leader long, p int, q int, node long, text binary")
             .groupBy("leader", "p", "q").applyInArrow(_compare(size, percent), "a long, b long"))
    labels = component_labels(links)
    classes = (sets.select("doc_id", "node", "n_shingles").join(labels, "node", "left")
               .withColumn("class", F.coalesce("component", "node")))
    first = (classes.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("component_id")))
    return classes.join(first, "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document in ``documents``."""
    return near_duplicate_classes(spark.read.parquet(f"{data_dir}/documents.parquet"))
