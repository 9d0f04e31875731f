"""Remove lines that stand in many documents (menus, licence lines, footers).

A line's key is the line without surrounding white space and with A-Z in lower
case.  The job counts, for every key, the documents that hold it, and drops the
lines whose key reaches a threshold.

1. Each task hashes the lines of its documents and counts distinct keys per
   document before anything is shuffled, so a line that everybody has costs one
   row per block of text.
2. Keys that reach the threshold are split into shards by hash.  Each shard gets
   a minimal perfect hash, which gives every key its own place in two plain
   arrays: the key's fingerprint and its document count.
3. Documents probe the arrays: the hashes of their lines travel, packed, to the
   shard that answers for them.  Lines themselves are never joined or sorted.
   Every shard answers in several tasks that share the documents out, the more the
   more lines there are, so a line that all documents have does not load a single task.
4. A document gets back the set of its frequent keys and drops those lines.

Keys are compared by 64-bit hashes.  A line is dropped by mistake if its hash
equals that of a frequent line: a chance of one in 2**64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from aurum.llm.perfect_hash import build_index, probe_index
from aurum.llm.text_arrays import Block, blocks, span_hashes
from aurum.session import saved

KEYS_PER_SHARD = 200_000
SLICES = 32  # tasks per shard, at least
KEYS_PER_TASK = 4_000_000


def line_keys(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and byte length of every line's key, and per document its first line."""
    low = block.lowered()
    starts, ends, first = low.lines()
    solid = low.solid()
    a, b = np.searchsorted(solid, starts), np.searchsorted(solid, ends) - 1
    full = b >= a
    begin, end = np.zeros(len(a), np.int64), np.zeros(len(a), np.int64)
    begin[full], end[full] = solid[a[full]], solid[b[full]] + 1
    return span_hashes(low.data, begin, end), end - begin, first


def _distinct_keys(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Document index and key hash, each pair once; blank lines have no key."""
    keys, lengths, first = line_keys(block)
    doc = np.repeat(np.arange(block.n_docs), np.diff(first))[lengths > 0]
    keys = keys[lengths > 0]
    order = np.lexsort((keys, doc))
    doc, keys = doc[order], keys[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = (doc[1:] != doc[:-1]) | (keys[1:] != keys[:-1])
    return doc[new], keys[new]


def _count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch["text"]):
            keys, counts = np.unique(_distinct_keys(block)[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "n"])


def _pack_probes(n_shards: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                doc, keys = _distinct_keys(block)
                shard = (keys % np.uint64(n_shards)).astype(np.int64)
                order = np.lexsort((shard, doc))
                doc, keys, shard = doc[order], keys[order], shard[order]
                cut = np.flatnonzero(np.diff(doc * n_shards + shard, prepend=-1))
                offsets = np.append(cut, len(keys)).astype(np.int32) * 8
                packed = pa.Array.from_buffers(pa.binary(), len(cut), [
                    None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(keys.tobytes())])
                row = pa.array(doc[cut] + block.first_row)
                yield pa.RecordBatch.from_arrays([batch["doc_id"].take(row), batch["digest"].take(row), pa.array(shard[cut]), packed],
                                                 ["doc_id", "digest", "shard", "keys"])
    return pack


def _build_shard(key: tuple, table: pa.Table) -> pa.Table:
    index = build_index(table["key"].to_numpy().view(np.uint64), table["n"].to_numpy())
    return pa.table({"shard": [key[0].as_py()], "index": pa.array([index], pa.binary())})


def _answer(key: tuple, probes: pa.Table, shard: pa.Table) -> pa.Table:
    ids, found = [], []
    if len(shard) and len(probes):
        packed = probes["keys"].to_pylist()
        keys = np.frombuffer(b"".join(packed), np.uint64)
        counts = probe_index(shard["index"][0].as_py(), keys)
        end = 0
        for row, part in enumerate(packed):
            begin, end = end, end + len(part) // 8
            hit = keys[begin:end][counts[begin:end] > 0]
            if len(hit):
                ids.append(row)
                found.append(hit.tobytes())
    row = pa.array(ids, pa.int64())
    return pa.table({"doc_id": probes["doc_id"].take(row), "digest": probes["digest"].take(row),
                     "frequent": pa.array(found, pa.binary())})


def _drop_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drops the lines whose keys are listed in the last column."""
    for batch in batches:
        texts, frequent = batch["text"], batch.column(batch.num_columns - 1).to_pylist()
        kept, n_lines, n_dropped = [], [], []
        for block in blocks(texts):
            keys, lengths, first = line_keys(block)
            for i in range(block.n_docs):
                raw = block.data[block.offsets[i]:block.offsets[i + 1]].tobytes()
                a, b = first[i], first[i + 1]
                drop = np.zeros(b - a, dtype=bool)
                if parts := frequent[block.first_row + i]:
                    hits = np.frombuffer(b"".join(parts), np.uint64)
                    drop = np.isin(keys[a:b], hits) & (lengths[a:b] > 0)
                if drop.any():
                    raw = b"\n".join(x for x, gone in zip(raw.split(b"\n"), drop.tolist()) if not gone)
                kept.append(raw)
                n_lines.append(b - a)
                n_dropped.append(int(drop.sum()))
        done = {"text": pa.array(kept, pa.binary()).cast(pa.string()),
                "n_lines": pa.array(n_lines, pa.int64()), "n_dropped": pa.array(n_dropped, pa.int64())}
        names = [x for x in batch.schema.names[:-1] if x != "text"]
        yield pa.RecordBatch.from_arrays([batch[x] for x in names] + list(done.values()), names + list(done))


def drop_frequent_lines(docs: DataFrame, min_docs: int = 10) -> DataFrame:
    """``docs`` with the lines left out whose key stands in at least ``min_docs`` documents.

    Needs the columns ``doc_id`` and ``text``; others pass through.  Adds ``n_lines``
    (before dropping) and ``n_dropped``, replacing columns of those names.  A null
    text reads as one empty line and comes back as an empty text.  Blank lines have
    no key and always stay.  Rows with a repeated or null ``doc_id`` count as
    documents of their own.  An empty table gives an empty table.
    """
    docs = docs.drop("n_lines", "n_dropped")
    seen = Observation()
    counts = (docs.select("text").mapInArrow(_count_keys, "key long, n long").observe(seen, F.sum("n").alias("n"))
              .groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= min_docs))
    counts = saved(counts, "line-counts")
    kept, most = counts.agg(F.count("key"), F.coalesce(F.max("n"), F.lit(0))).first()
    n_shards = 1 + kept // KEYS_PER_SHARD
    found = seen.get["n"] if kept else 0
    slices = max(SLICES, (found // n_shards + most) // KEYS_PER_TASK)
    shard = F.expr(f"cast(pmod(pmod(key, {n_shards}) + if(key < 0, {2**64 % n_shards}, 0), {n_shards}) as long)")
    index = (counts.withColumn("shard", shard).groupBy("shard")
             .applyInArrow(_build_shard, "shard long, index binary"))
    index = index.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    kind = docs.schema["doc_id"].dataType.simpleString()
    # Rows are told apart by id and text: ids can be null or repeated, and equal texts have equal answers.
    digest = F.xxhash64("text")
    probes = (docs.select("doc_id", digest.alias("digest"), "text")
              .mapInArrow(_pack_probes(n_shards), f"doc_id {kind}, digest long, shard long, keys binary")
              .withColumn("slice", F.pmod(F.xxhash64("doc_id", "digest"), F.lit(slices)).cast("int")))
    answers = (probes.groupBy("shard", "slice").cogroup(index.groupBy("shard", "slice"))
               .applyInArrow(_answer, f"doc_id {kind}, digest long, frequent binary")
               .groupBy("doc_id", "digest").agg(F.collect_set("frequent").alias("frequent")))
    free = "_" * (1 + max(len(x) for x in docs.columns))  # longer than any column's name, so it is not taken
    answers = answers.select(*(F.col(x).alias(free + x) for x in answers.columns))
    marked = (docs.join(answers, docs["doc_id"].eqNullSafe(F.col(f"{free}doc_id")) & (digest == F.col(f"{free}digest")), "left")
              .select(*(docs[x] for x in docs.columns), f"{free}frequent"))
    rest = [f for f in docs.schema.fields if f.name != "text"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest)
    return marked.mapInArrow(_drop_lines, f"{schema}, text string, n_lines long, n_dropped long")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document of ``documents``: its lines, those dropped, and a digest of what is kept."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return drop_frequent_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
