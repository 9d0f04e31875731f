"""Approximate nearest neighbours by beam search in pruned graphs.

Equal vectors are stored once, with the smallest ids that hold them.  The vectors
are dealt into shards of a bounded size, and each shard builds a directed graph:
a greedy search for a vector proposes its neighbours, and pruning keeps an edge
only if no kept neighbour is clearly nearer to its end (by the factor ``RELAX``),
so edges point in many directions.  Every query searches every shard with a beam,
in blocks of queries, and the best of all shards are its answer.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aurum.session import saved

SHARD_VECTORS = 2000
QUERY_BLOCK = 2000
EDGES = 24
BUILD_BEAM = 40
SEARCH_BEAM = 64
RELAX = 1.2
STEP = 512


def _gaps(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between each row of ``a`` and its own rows of ``b``."""
    diff = b - a[:, None, :]
    return np.einsum("ijk,ijk->ij", diff, diff)


def beam_search(gaps: Callable[[np.ndarray], np.ndarray], n: int, edges: np.ndarray, entry: int,
                beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest vectors found for each of ``n`` queries and their squared distances (inf: none).

    ``gaps`` gives each query's squared distances to the vectors in its row of indexes.
    """
    rows = np.arange(n)
    ids = np.full((n, beam), -1, np.int64)
    far = np.full((n, beam), np.inf, np.float32)
    done = np.ones((n, beam), dtype=bool)
    ids[:, 0], done[:, 0] = entry, False
    met = np.zeros((n, len(edges)), dtype=bool)  # each vector is looked at once, so the search ends
    met[:, entry] = True
    far[:, 0] = gaps(ids[:, :1])[:, 0]
    while not done.all():
        pick = np.where(done, np.inf, far).argmin(1)
        live = ~done[rows, pick]
        done[rows, pick] = True
        near = np.where(live[:, None], edges[ids[rows, pick]], -1)
        near[met[rows[:, None], near] & (near >= 0)] = -1
        met[np.repeat(rows, near.shape[1])[near.ravel() >= 0], near[near >= 0]] = True
        gap = np.where(near >= 0, gaps(near), np.inf).astype(np.float32)
        all_ids = np.concatenate([ids, near], 1)
        all_far = np.concatenate([far, gap], 1)
        all_done = np.concatenate([done, near < 0], 1)
        best = np.argsort(all_far, 1, kind="stable")[:, :beam]
        ids, far, done = (np.take_along_axis(x, best, 1) for x in (all_ids, all_far, all_done))
        done |= np.isinf(far)
    return ids, far


def prune(apart: np.ndarray, points: np.ndarray, near: np.ndarray) -> np.ndarray:
    """For each point at most ``EDGES`` of its candidates ``near`` (-1: none) that lie in different directions.

    ``apart`` holds the squared distances between all vectors of the shard.
    """
    rows = np.arange(len(points))
    gap = apart[points[:, None], near]
    gap[(near < 0) | (near == points[:, None])] = np.inf
    kept = np.full((len(points), EDGES), -1, np.int64)
    for k in range(EDGES):
        pick = gap.argmin(1)
        live = np.isfinite(gap[rows, pick])
        if not live.any():
            break
        kept[live, k] = near[rows, pick][live]
        gap[RELAX * RELAX * apart[near[rows, pick][:, None], near] <= gap] = np.inf
        gap[rows, pick] = np.inf
    return kept


def build_graph(vectors: np.ndarray, seed: int = 1) -> tuple[np.ndarray, int]:
    """The edges of every vector (-1: none) and the vector where searches start."""
    n, rng = len(vectors), np.random.default_rng(seed)
    entry = int(_gaps(vectors.mean(0)[None], vectors[None])[0].argmin())
    edges = rng.integers(0, n, (n, EDGES))
    squares = (vectors * vectors).sum(1)
    apart = np.maximum(squares[:, None] + squares - 2 * (vectors @ vectors.T), 0)
    for _ in range(2):
        order = rng.permutation(n)
        for points in np.split(order, range(STEP, n, STEP)):
            found, _ = beam_search(lambda ids: apart[points[:, None], ids], len(points), edges, entry, BUILD_BEAM)
            edges[points] = prune(apart, points, np.concatenate([found, edges[points]], 1))
            ends = edges[points].ravel()
            starts = np.repeat(points, EDGES)[ends >= 0]
            ends = ends[ends >= 0]
            by_end = np.argsort(ends, kind="stable")
            starts, ends = starts[by_end], ends[by_end]
            to, first, counts = np.unique(ends, return_index=True, return_counts=True)
            place = np.arange(len(ends)) - np.repeat(first, counts)
            back = np.full((len(to), EDGES), -1, np.int64)
            fits = place < EDGES
            back[np.repeat(np.arange(len(to)), counts)[fits], place[fits]] = starts[fits]
            edges[to] = prune(apart, to, np.concatenate([edges[to], back], 1))
    return edges, entry


def _matrix(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy().astype(kind).reshape(len(column), -1)


def _build(key: tuple, table: pa.Table) -> pa.Table:
    vectors = _matrix(table["vector"], np.float64)
    edges, entry = build_graph(vectors.astype(np.float32))
    ids = table["ids"].combine_chunks()
    out = io.BytesIO()
    np.savez(out, vectors=vectors, edges=edges, entry=entry, ids=ids.flatten().to_numpy(),
             first=np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy())]))
    return pa.table({"size": pa.array([key[0].as_py()], pa.int32()), "graph": pa.array([out.getvalue()], pa.binary())})


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                graph = np.load(io.BytesIO(batch["graph"][row].as_py()))
                vectors, ids, first, edges = (graph[x] for x in ("vectors", "ids", "first", "edges"))
                asked = batch["queries"][row].values
                own = asked.field("id").to_numpy()
                points = asked.field("vector").flatten().to_numpy().astype(np.float64).reshape(len(own), -1)
                single = vectors.astype(np.float32)
                found = {"query_id": [], "vec_id": [], "score": []}
                for part in np.split(np.arange(len(own)), range(STEP, len(own), STEP)):
                    asking = points[part].astype(np.float32)
                    near, _ = beam_search(lambda i: _gaps(asking, single[i]), len(part), edges,
                                          int(graph["entry"]), max(SEARCH_BEAM, 2 * k))
                    exact = np.sqrt(_gaps(points[part], vectors[near]))
                    exact[near < 0] = np.inf
                    for i, q in enumerate(part):
                        far = np.sort(exact[i])[min(k, len(exact[i]) - 1)]  # as near as the last place, its ties included
                        order = np.flatnonzero((exact[i] <= far) & (near[i] >= 0))
                        hits = sorted((exact[i, j], int(v)) for j in order
                                      for v in ids[first[near[i, j]]:first[near[i, j] + 1]] if v != own[q])[:k]
                        found["query_id"] += [int(own[q])] * len(hits)
                        found["score"] += [float(s) for s, _ in hits]
                        found["vec_id"] += [v for _, v in hits]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found["query_id"], pa.int64()), pa.array(found["vec_id"], pa.int64()),
                     pa.array(found["score"], pa.float64())], ["query_id", "vec_id", "score"])
    return search


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """For each query its ``k`` nearest vectors: query_id, rank, vec_id, score (Euclidean distance).

    Both frames need ``vec_id`` and ``embedding``; other columns are ignored.  A vector
    is never its own neighbour (by id).  Equal distances go by ``vec_id``.  Vectors that
    are null, empty, zero, or hold a null, NaN or infinity take no part, nor do rows
    without an id; vectors of different lengths never meet.  Distances are exact, the
    choice of neighbours is approximate.
    """
    def usable(df: DataFrame) -> DataFrame:
        whole = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        return (df.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector"))
                .where(F.col("id").isNotNull() & (F.size("vector") > 0) & whole)
                .where(F.exists("vector", lambda x: x != 0)).withColumn("size", F.size("vector")))

    first = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    distinct = saved(usable(vectors).distinct().withColumn("nth", first).where(F.col("nth") <= k + 1)
                     .groupBy("vector", "size").agg(F.sort_array(F.collect_list("id")).alias("ids")), "vectors")
    shards = 1 + distinct.count() // SHARD_VECTORS
    graphs = (distinct.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)))
              .repartition(shards, "size", "shard").groupBy("size", "shard")  # slow to build, however few the bytes
              .applyInArrow(_build, "size int, graph binary"))
    asked = usable(queries).distinct()
    blocks = 1 + asked.count() // QUERY_BLOCK
    asked = (asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).groupBy("size", "block")
             .agg(F.collect_list(F.struct("id", "vector")).alias("queries")))
    pairs = (saved(graphs, "graphs").withColumn("block", F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")))
             .join(asked, ["size", "block"]).select("graph", "queries").repartition(shards * blocks))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return (pairs.mapInArrow(_search(k), "query_id long, vec_id long, score double")
            .withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def neighbours_of_every_hundredth(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest of all ``embeddings`` for those whose id is divisible by 100."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
