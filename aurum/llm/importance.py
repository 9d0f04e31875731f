"""Choose documents that resemble good ones, by importance resampling.

Two generative models of hashed words and word pairs are counted: one over a
sample of documents labelled good (the target), one over all documents.  A
document's importance is the ratio of its probabilities under the two, as a
logarithm.  Adding Gumbel noise to it and taking the k greatest sums draws k
documents without replacement, each with a chance in proportion to its importance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.llm.array_sums import summed
from aurum.llm.text_arrays import Block, blocks, shingle_hashes
from aurum.operators.skew import rank_within
from aurum.session import saved

BUCKETS = 1 << 16
TARGET_DOCS = 50_000


def _features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and word pairs, and the document of each."""
    low, found, docs = block.lowered(), [], []
    for size in (1, 2):
        hashes, first = shingle_hashes(low, size)
        found.append((hashes % np.uint64(BUCKETS)).astype(np.int64))
        docs.append(np.repeat(np.arange(block.n_docs), np.diff(first)))
    return np.concatenate(found), np.concatenate(docs)


def _count(batch: pa.RecordBatch, counts: np.ndarray) -> None:
    for block in blocks(batch["text"]):
        counts += np.bincount(_features(block)[0], minlength=BUCKETS).astype(np.int32)


def _score(ratio: np.ndarray):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [np.zeros(0)]
            for block in blocks(batch["text"]):
                features, doc = _features(block)
                sums.append(np.bincount(doc, ratio[features], block.n_docs))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.concatenate(sums))],
                                             ["doc_id", "log_weight"])
    return score


def resample(docs: DataFrame, good: DataFrame, share: float, seed: int = 11) -> DataFrame:
    """Per document: doc_id, log_weight, and whether it is among the ``share`` that is drawn (``kept``).

    ``docs`` needs ``doc_id`` and ``text``; ``good`` holds the ``doc_id`` of documents
    labelled good, of which at most about ``TARGET_DOCS`` are used.  A null or empty
    text has a log weight of 0.  Documents with equal sums are drawn together or not
    at all.  Without good documents all weights are near 0 and the draw is uniform.
    """
    docs, good = docs.select("doc_id", "text"), good.select("doc_id").where("doc_id is not null").distinct()
    part = min(1.0, TARGET_DOCS / max(1, good.count()))
    chosen = good.where(F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000)) < int(part * 1_000_000))
    target = summed(docs.join(F.broadcast(chosen), "doc_id", "left_semi").select("text"), _count, BUCKETS)
    raw = summed(docs.select("text"), _count, BUCKETS)
    usual = (raw + 1) / (raw.sum() + BUCKETS)
    ratio = np.log((target + 100 * usual) / (target.sum() + 100)) - np.log(usual)
    kind = docs.schema["doc_id"].dataType.simpleString()
    drawn = (F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    uniform = F.when(F.col("doc_id").isNull(), F.greatest(F.rand(seed), F.lit(1e-16))).otherwise(drawn)  # one draw for each row without an id
    scored = saved(docs.mapInArrow(_score(ratio), f"doc_id {kind}, log_weight double")
                   .withColumns({"drawn": F.col("log_weight") - F.log(-F.log(uniform)), "all": F.lit(0)}), "importance")
    k = round(share * scored.count())
    return (rank_within(scored, "all", "drawn", name="place")
            .select("doc_id", "log_weight", (F.col("place") <= k).alias("kept")))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw from ``documents`` as many as are good, going by the share among ``labels``."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    share = labels.agg(F.avg((F.col("quality") == 1).cast("double"))).first()[0] or 0.0
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return resample(docs, labels.where("quality = 1"), share)
