"""Product bundles, private figures, claim scores and reserves against brute force."""

from __future__ import annotations

import datetime as dt
import random
import uuid
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from aurum.plans import reserves
from aurum.plans.accounts import claim_reserve_triangle
from aurum.plans.claim_network import walk_shares
from aurum.plans.customers import frequent_sets, private_regional_statistics


def test_frequent_sets_equal_brute_force(spark):
    rnd = random.Random(4)
    baskets = [sorted({f"p{min(int(rnd.expovariate(0.4)), 9)}" for _ in range(rnd.randint(1, 6))}) for _ in range(200)]
    got = {tuple(r.products): (r.customers, r.share, r.lift) for r in
           frequent_sets(spark.createDataFrame([(b,) for b in baskets], "items array<string>"), 0.05).collect()}
    items, n = sorted({x for b in baskets for x in b}), len(baskets)
    held = {s: sum(set(s) <= set(b) for b in baskets) for k in range(1, 7) for s in combinations(items, k)}
    want = {s: c for s, c in held.items() if len(s) > 1 and c >= 0.05 * n}
    assert want and {s: v[0] for s, v in got.items()} == want
    for s, (customers, share, lift) in got.items():
        assert share == customers / n
        assert lift == pytest.approx(share / np.prod([held[(x,)] / n for x in s]))


def test_no_baskets(spark):
    assert frequent_sets(spark.createDataFrame([], "items array<string>"), 0.1).count() == 0


def test_walk_shares_equal_dense_solution(spark):
    rnd = random.Random(8)
    claims = [(f"c{i}", rnd.choice([None, *"stuvwxyz"]), rnd.choice([None, "a1", "a2", "a3", "a4"]), rnd.random() < 0.15)
              for i in range(80)]
    links = [(("claim", c), (kind, hub)) for c, x, y, _ in claims for kind, hub in (("customer", x), ("agent", y)) if hub]
    nodes = sorted({n for link in links for n in link})
    at = {n: i for i, n in enumerate(nodes)}
    step = np.zeros((len(nodes), len(nodes)))
    for a, b in links:
        step[at[a], at[b]] = step[at[b], at[a]] = 1
    step /= step.sum(axis=0)
    home = np.array([float(any(n == ("claim", c) and bad for c, _, _, bad in claims)) for n in nodes])
    share = np.linalg.solve(np.eye(len(nodes)) - 0.85 * step, 0.15 * home / home.sum())
    schema = "ClaimID string, CustomerID string, AgentID string, refused boolean"
    got = {r.ClaimID: r.score for r in walk_shares(spark.createDataFrame(claims, schema)).collect()}
    want = {c: share[at["claim", c]] for c, x, y, bad in claims if (x or y) and not bad}
    assert got.keys() == want.keys()
    assert all(got[c] == pytest.approx(want[c], rel=0.01) for c in want)
    clean = walk_shares(spark.createDataFrame([(*c[:3], False) for c in claims], schema))
    assert {r.score for r in clean.collect()} == {0.0}


def test_private_figures_are_near_and_differ(spark, scratch):
    folder = f"{scratch}/regions-{uuid.uuid4().hex}"
    at = F.lit(dt.datetime(2024, 1, 1)).alias("LoadedAt")
    who = F.concat(F.lit("CUS"), "id").alias("CustomerID")
    none = F.lit(None).cast("string")
    city = F.when(F.col("id") < 5, "Small Town").when(F.col("id") % 2 == 0, "north").otherwise("South")
    spark.range(4005).select(who, none.alias("FullName"), none.alias("Gender"), none.alias("DOB"), city.alias("City"), none.alias("Country"),
                             none.alias("Email"), none.alias("Phone"), none.alias("JoinDate"), at).write.parquet(f"{folder}/raw_customer.parquet")
    paid = F.when(F.col("id") == 6, "₦9,000,000,000").when(F.col("id") == 7, "-₦500").otherwise("₦20,000")
    spark.range(4005).select(F.col("id").cast("string").alias("TransactionID"), none.alias("PolicyNo"), who, none.alias("ProductID"),
                             none.alias("TransactionDate"), paid.alias("Amount"), none.alias("PaymentMethod"), none.alias("Channel"),
                             at).write.parquet(f"{folder}/raw_transaction.parquet")
    first, second = ({r.City: r for r in private_regional_statistics(spark, folder).collect()} for _ in range(2))
    assert first.keys() == second.keys() == {"North", "South"}
    assert all(abs(x[c].customers - 2000) <= 30 for x in (first, second) for c in x)
    assert all(abs(x["North"].paid - 1999 * 20_000 - 1_000_000) <= 3e7 for x in (first, second))
    assert {c: first[c].paid for c in first} != {c: second[c].paid for c in second}


def test_reserve_follows_the_triangle(spark, sf01, scratch):
    day = dt.date(2025, 6, 30)
    folder = f"{scratch}/claims-{uuid.uuid4().hex}"
    spark.read.parquet(f"{sf01}/raw_claim.parquet").where(F.to_date("LoadedAt") <= F.lit(day)).write.parquet(f"{folder}/raw_claim.parquet")
    cells = {((r.claim_month.year - 2025) * 12 + r.claim_month.month, r.months_to_decision): r.approved_to_date
             for r in claim_reserve_triangle(spark, folder).collect()}
    months = {i for i, _ in cells}
    assert max(i + j for i, j in cells) == 6  # the extract reaches into June
    growth = {}
    for j in range(max(j for _, j in cells)):
        both = [i for i in months if (i, j + 1) in cells]
        before = sum(cells[i, j] for i in both)
        growth[j] = sum(cells[i, j + 1] for i in both) / before if before else 1.0
    last = {i: max(j for m, j in cells if m == i) for i in months}
    want = sum(cells[i, last[i]] * (np.prod([growth[j] for j in growth if j >= last[i]]) - 1) for i in months)
    a, b = (reserves.reserve_uncertainty(spark, sf01, day).first() for _ in range(2))
    assert a == b and a.reserve == pytest.approx(want)
    assert a.approved == pytest.approx(sum(cells[i, last[i]] for i in months))
    assert a.reserve_low < a.reserve < a.reserve_high


def test_poisson_counts(spark):
    counts = dict(spark.range(200_000).select(F.xxhash64("id").alias("h")).groupBy(reserves._poisson(F.col("h"))).count().collect())
    for k, share in enumerate((0.3679, 0.3679, 0.1839, 0.0613)):
        assert counts[k] / 200_000 == pytest.approx(share, abs=0.005)
    assert max(counts) >= 6
