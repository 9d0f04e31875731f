"""Ranked search for the words of many queries, with upper bounds from small sketches.

* A first pass keeps, per document, its length and the terms that some query asks for.
* Each term of a document has an impact, its part of the score before the term's weight.
  A document's impacts are folded into a sketch: terms are hashed to a few hundred places,
  and each place keeps the greatest impact.
* One product of a block of sketches with the weights of all queries gives an upper bound
  of every score, since no impact is greater than the one in its place.
* Per query, documents are scored exactly in descending order of their bounds, until no
  bound reaches the score of the tenth best so far.  So the result is exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aurum.llm.text_arrays import NO_LETTER_OR_DIGIT, blocks, mix, span_strings
from aurum.session import saved

BLOCK_BYTES = 1 << 22
PLACES = 2048
DOCS_AT_ONCE = 2048
SCORED_AT_ONCE = 16
QUERIES_AT_ONCE = 2000
QUERY_CHARS_AT_ONCE = 16_000_000


def _terms(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """All terms of a block of texts, and where each text's terms begin."""
    for block in blocks(texts, BLOCK_BYTES):
        block = block.lowered()
        starts, ends, first = block.words(NO_LETTER_OR_DIGIT)
        yield span_strings(block.data, starts, ends), first


def _postings(wanted: pa.Array):
    """Per document its number of terms, and which of the ``wanted`` ones it has how often."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for terms, first in _terms(batch["text"]):
                n = len(first) - 1
                found = pc.index_in(terms, wanted).fill_null(-1).to_numpy()
                doc = np.repeat(np.arange(n), np.diff(first))
                key, times = np.unique((doc * len(wanted) + found)[found >= 0], return_counts=True)
                offsets = pa.array(np.searchsorted(key, np.arange(n + 1) * len(wanted)).astype(np.int32))
                lists = (pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32))) for x in (key % max(len(wanted), 1), times))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(row, n), pa.array(np.diff(first)), *lists],
                                                 ["doc_id", "n_terms", "terms", "times"])
                row += n
    return scan


class _Best:
    """The best documents of every query so far; equal scores rank by smaller id, null ids last."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.least = np.ones(queries, np.int64)  # what a document must score to be among them
        self.query, self.score, self.doc = np.zeros((3, 0), np.int64)

    def taken(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The documents found since the last call; what they scored stays the least to reach."""
        out = self.query, self.score, self.doc
        self.query, self.score, self.doc = np.zeros((3, 0), np.int64)
        return out

    def add(self, query: np.ndarray, score: np.ndarray, doc: np.ndarray) -> None:
        """``doc`` holds positions in the order of ids."""
        fit = score >= self.least[query]
        query, score, doc = (np.concatenate([a, b[fit]]) for a, b in
                             ((self.query, query), (self.score, score), (self.doc, doc)))
        order = np.lexsort((doc, -score, query))
        query, score, doc = query[order], score[order], doc[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        self.query, self.score, self.doc = (x[place < self.k] for x in (query, score, doc))
        last = place == self.k - 1
        self.least[query[last]] = score[last]


def _search(weights: list[dict[int, int]], n_terms: int, n_docs: int, all_terms: int, k: int):
    """The best documents for queries given as weights by term, from postings."""
    sizes = np.array([len(x) for x in weights])
    query_terms = np.array([t for x in weights for t in x], np.int64)
    query_weights = np.array([w for x in weights for w in x.values()], np.int64)
    begins = np.cumsum(sizes) - sizes
    place_of = (mix(np.arange(n_terms, dtype=np.uint64) + np.uint64(1)) % np.uint64(PLACES)).astype(np.int64)

    def exact(query: np.ndarray, doc: np.ndarray, keys: np.ndarray, impacts: np.ndarray) -> np.ndarray:
        """Scores of pairs of a query and a document."""
        n = sizes[query]
        pair = np.repeat(np.arange(len(query)), n)
        at = np.arange(len(pair)) - np.repeat(np.cumsum(n) - n, n) + begins[query][pair]
        key = doc[pair] * n_terms + query_terms[at]
        where = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
        scores = np.zeros(len(query), np.int64)
        hit = keys[where] == key
        np.add.at(scores, pair[hit], query_weights[at[hit]] * impacts[where[hit]])
        return scores

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_place = np.zeros((PLACES, len(weights)), np.float32)
        np.add.at(by_place, (place_of[query_terms], np.repeat(np.arange(len(weights)), sizes)), query_weights)
        best = _Best(len(weights), k)
        for whole in batches:
            whole = whole.take(pc.sort_indices(whole["doc_id"], null_placement="at_end"))
            for start in range(0, len(whole), DOCS_AT_ONCE):
                batch = whole.slice(start, DOCS_AT_ONCE)
                doc = pc.list_parent_indices(batch["terms"]).to_numpy()
                if not len(doc):
                    continue
                term, times = (batch[x].flatten().to_numpy().astype(np.int64) for x in ("terms", "times"))
                length = 25 + 75 * batch["n_terms"].to_numpy() * n_docs // all_terms
                impacts = 1_000_000_000 * times // (1000 * times + 8 * length[doc])
                sketches = np.zeros((len(batch), PLACES), np.float32)
                np.maximum.at(sketches, (doc, place_of[term]), impacts)
                bounds = (sketches @ by_place) * np.float32(1.001)  # more than single precision can lose
                order = np.argsort(-bounds, axis=0)
                keys, open_ = doc * n_terms + term, np.arange(len(weights))
                for at in range(0, len(batch), SCORED_AT_ONCE):
                    docs = order[at:at + SCORED_AT_ONCE, open_]
                    hopeful = bounds[docs, open_] >= best.least[open_]
                    query, chosen = np.broadcast_to(open_, docs.shape)[hopeful], docs[hopeful]
                    if not len(query):
                        break
                    best.add(query, exact(query, chosen, keys, impacts), start + chosen)
                    open_ = open_[hopeful[-1]]
            query, score, found = best.taken()
            yield pa.RecordBatch.from_arrays([pa.array(query), whole["doc_id"].take(pa.array(found)), pa.array(score)],
                                             ["query", "doc_id", "score"])
    return search


def _search_block(docs: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Results for so many queries as the driver and every task can hold."""
    rows = queries.select("query", "text").orderBy("query").collect()
    terms = [Counter(x for part, _ in _terms(pa.array([row.text], pa.string())) for x in part.to_pylist()) for row in rows]
    wanted = sorted(set().union(*terms))
    kind = docs.schema["doc_id"].dataType.simpleString()
    postings = saved(docs.select("doc_id", "text").mapInArrow(
        _postings(pa.array(wanted, pa.large_string())), f"doc_id {kind}, n_terms long, terms array<int>, times array<int>"), "postings")
    n_docs, all_terms = postings.where("n_terms > 0").agg(F.count(F.lit(1)), F.sum("n_terms")).first()
    held = dict(postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # the queries' terms alone
    weight = {x: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[i] + 1))) for i, x in enumerate(wanted) if i in held}
    place = {x: i for i, x in enumerate(wanted)}
    weights = [{place[x]: weight[x] * n for x, n in count.items() if weight.get(x)} for count in terms]
    asked = [i for i, x in enumerate(weights) if x]
    if not asked:
        return postings.limit(0).selectExpr("0L AS query", "doc_id", "0L AS score")
    found = postings.where("n_terms > 0").mapInArrow(
        _search([weights[i] for i in asked], len(wanted), n_docs, all_terms, k), f"query long, doc_id {kind}, score long")
    numbers = F.array(*(F.lit(rows[i].query) for i in asked))
    return found.withColumn("query", F.element_at(numbers, (F.col("query") + 1).cast("int")))


def ranked_search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for every query; equal scores rank by smaller id.

    ``docs`` needs ``doc_id`` and ``text``, ``queries`` needs ``item_id`` and ``text``; other columns are
    ignored.  Terms are runs of letters, digits and non-ASCII characters, with A-Z in lower case.  A
    document scores for every term of the query that it holds, more for rare terms and for terms that
    fill much of it.  Null texts have no terms, and a query without known terms has no results.
    Repeated documents rank one after another, null ids last; repeated queries repeat their results.

    Returns item_id, rank (from 1), doc_id and score.  Queries are searched in blocks of at most about
    ``QUERIES_AT_ONCE``, each of which reads the documents once more.
    """
    queries = saved(queries.select("item_id", "text").withColumn("query", F.monotonically_increasing_id()), "queries")
    count, chars = queries.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    parts = 1 + max(count // QUERIES_AT_ONCE, chars // QUERY_CHARS_AT_ONCE)
    found = reduce(DataFrame.unionByName, (_search_block(docs, queries.where(F.col("query") % parts == i), k) for i in range(parts)))
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .join(queries.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score"))


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each item of ``benchmark`` best."""
    return ranked_search(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
