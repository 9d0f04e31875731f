"""Operators checked against brute force on small frames built here."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from aurum.operators import maintenance as M
from aurum.operators.graph import connected_components
from aurum.operators.skew import rank_within, skew_safe_join
from aurum.operators.versions import current_rows


def test_skew_safe_join_equals_plain_join(spark):
    rnd = random.Random(3)
    facts = [(i, rnd.choice(["HOT"] * 8 + ["a", "b", "c", None, "zz"])) for i in range(400)]
    big = spark.createDataFrame(facts, "id int, k string")
    small = spark.createDataFrame([("HOT", "fleet"), ("a", "A"), ("b", "B"), ("c", None)],
                                  "k string, name string")
    def key(r):
        return tuple((v is None, "" if v is None else str(v)) for v in r)

    for how in ("left", "inner"):
        want = sorted((tuple(r) for r in big.join(small, "k", how).collect()), key=key)
        got = sorted((tuple(r) for r in skew_safe_join(big, small, "k", how, hot=["HOT"])
                      .select("k", "id", "name").collect()), key=key)
        assert got == want


def test_rank_within_equals_window_rank(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["north", "south", None]), float(rnd.randint(0, 30))) for _ in range(300)]
    df = spark.createDataFrame(rows, "g string, v double").withColumn("id", F.monotonically_increasing_id())
    want = {r.id: r.r for r in df.withColumn(
        "r", F.rank().over(Window.partitionBy("g").orderBy(F.col("v").desc()))).collect()}
    got = {r.id: r.rank for r in rank_within(df, "g", "v", pieces=7).collect()}
    assert got == want


def test_rank_within_on_many_partitions(spark):
    df = spark.range(0, 300_000, 1, 12).selectExpr("id", "id % 3 as g", "xxhash64(id) % 50000 as v")
    want = df.withColumn("r", F.rank().over(Window.partitionBy("g").orderBy(F.col("v").asc_nulls_last())))
    got = rank_within(df, "g", "v", descending=False)
    assert got.count() == 300_000
    assert got.join(want, "id").where("rank = r").count() == 300_000


def test_connected_components_long_chain(spark):
    links = [(f"N{i + d:04d}", f"k{i}") for i in range(1000) for d in (0, 1)]
    nodes = spark.createDataFrame([(f"N{i:04d}",) for i in range(1002)], "node string")
    got = connected_components(spark.createDataFrame(links, "node string, key string"), nodes)
    assert {tuple(r) for r in got.groupBy("component").count().collect()} == {("N0000", 1001), ("N1001", 1)}


def test_current_rows_picks_latest(spark):
    rows = [("x", 1, "old"), ("x", 3, "new"), ("x", 2, "mid"), ("y", 1, "only")]
    df = spark.createDataFrame(rows, "k string, LoadedAt int, v string")
    assert sorted((r.k, r.v) for r in current_rows(df, "k").collect()) == [
        ("x", "new"), ("y", "only")]


def test_connected_components_brute_force(spark):
    # Made-up records and keys for the test.
    rnd = random.Random(11)
    nodes = [f"N{i:03d}" for i in range(60)]
    edges = [(n, f"k{rnd.randint(0, 45)}") for n in nodes for _ in range(rnd.randint(0, 2))]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    owner = {}
    for n, k in edges:
        if k in owner:
            a, b = find(n), find(owner[k])
            parent[max(a, b)] = min(a, b)
        else:
            owner[k] = n
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    want = {n: min(g) for g in groups.values() for n in g}
    e = spark.createDataFrame(edges, "node string, key string")
    v = spark.createDataFrame([(n,) for n in nodes], "node string")
    got = {r.node: r.component for r in connected_components(e, v).collect()}
    assert got == want


def test_file_skipping_stats_brute_force(spark, scratch):
    rows = [(f"c{i % 37:02d}", i % 11) for i in range(500)]
    path = f"{scratch}/skip"
    spark.createDataFrame(rows, "c string, n int").repartition(6).write.parquet(path)
    df = spark.read.parquet(path)
    files = (df.select(F.col("_metadata.file_path").alias("f"), "c")
             .groupBy("f").agg(F.min("c").alias("lo"), F.max("c").alias("hi")).collect())
    values = sorted({r[0] for r in rows})
    want = sum(sum(1 for f in files if f.lo <= v <= f.hi) for v in values) / len(values)
    total, got = M.file_skipping_stats(df, "c")
    assert total == len(files) and abs(got - want) < 1e-9


def test_zorder_preserves_rows_and_clusters(spark, sf01):
    from aurum.functions.gold_rules import TRANSACTION, gold_frame
    from aurum.plans.upkeep import zorder_law_holds
    tx = gold_frame(TRANSACTION, spark.read.parquet(f"{sf01}/raw_transaction.parquet"))
    clustered = M.zorder_frame(tx, ["TransactionDate", "CustomerID"], 16)
    assert M.same_rows(tx, clustered)
    import tempfile
    out = tempfile.mkdtemp(prefix="z-", dir="/tmp")
    clustered.write.mode("overwrite").parquet(out)
    assert zorder_law_holds(spark.read.parquet(out))


def test_multiset_diff_counts_copies(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "n int, s string")
    b = spark.createDataFrame([(1, None), (3, "y")], "n int, s string")
    got = sorted((r.n, r.s, r["__delta"]) for r in M.multiset_diff(a, b).collect())
    assert got == [(1, None, -1), (2, "x", -1), (3, "y", 1)]
    assert not M.same_rows(a, b) and M.same_rows(a, a.union(a).exceptAll(a))


