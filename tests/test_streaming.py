"""Streaming jobs: restarts, and extracts that arrive one by one, change nothing."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from aurum.operators import maintenance as M
from aurum.streaming import ingest, keyed_state, lapsed_claims


def test_lapse_alerts_no_duplicates_on_restart(spark, scratch, sf001):
    root = f"{scratch}/lapse-{uuid.uuid4().hex}"
    a = ingest.lapse_alerts_stream(spark, sf001, f"{root}/alerts", f"{root}/ck").count()
    b = ingest.lapse_alerts_stream(spark, sf001, f"{root}/alerts", f"{root}/ck").count()
    assert a == b


def _extracts(spark, source, name):
    """The landing table cut into five extracts by arrival."""
    rows = spark.read.parquet(f"{source}/{name}.parquet")
    cuts = rows.selectExpr("percentile_approx(unix_micros(LoadedAt), array(0.2, 0.4, 0.6, 0.8)) c").first().c
    at, edges = F.unix_micros("LoadedAt"), [-1, *cuts, 1 << 62]
    return [rows.where((at > low) & (at <= high)).coalesce(1) for low, high in zip(edges, edges[1:])]


def test_claims_after_a_lapse_whichever_stream_runs_ahead(spark, scratch, sf01):
    root = f"{scratch}/lapsed-{uuid.uuid4().hex}"
    landing = f"{root}/landing"
    names = ("raw_policy", "raw_claim")
    parts = {name: _extracts(spark, sf01, name) for name in names}
    for policies, claims in ((slice(0, 1), slice(0, 4)), (slice(1, 5), slice(4, 4)), (slice(5, 5), slice(4, 5)), (slice(5, 5), slice(5, 5))):
        for name, some in zip(names, (policies, claims)):
            for part in parts[name][some]:
                part.write.mode("append").parquet(f"{landing}/{name}.parquet")
        alerts = lapsed_claims.lapsed_claims_stream(spark, landing, f"{root}/jobs", 300)
    assert alerts.count() > 0
    assert M.same_rows(alerts, lapsed_claims.claim_after_lapse_stream(spark, sf01, 300))


def _arrivals(spark, rows, schema, path):
    """Append one extract, made up for the test, to a landing table."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def test_lapses_of_many_policies_need_few_state_rows(spark, scratch):
    root, at = f"{scratch}/many-{uuid.uuid4().hex}", [dt.datetime(2025, 1, day) for day in range(1, 6)]
    keys, schema = [f"P{i}" for i in range(3000)], "PolicyNo string, Status string, LoadedAt timestamp"
    for extract in ([(k, "Active", at[1]) for k in keys],
                    # a late row, a copy, a lapse, a return and a second lapse
                    [(k, s, at[n]) for k in keys[:100] for s, n in (("Inactive", 0), ("Active", 1), ("Inactive", 4), ("Inactive", 2), ("Active", 3))]):
        _arrivals(spark, extract, schema, f"{root}/landing/raw_policy.parquet")
        alerts = ingest.lapse_alerts_stream(spark, f"{root}/landing", f"{root}/alerts", f"{root}/ck")
    expected = [(k, at[n], at[n - 1]) for k in keys[:100] for n in (2, 4)]
    assert sorted(map(tuple, alerts.collect())) == sorted(expected)
    assert spark.read.format("statestore").load(f"{root}/ck").count() <= keyed_state.BUCKETS


def test_first_reports_of_many_claims_need_few_state_rows(spark, scratch):
    root, at = f"{scratch}/many-{uuid.uuid4().hex}", [dt.datetime(2025, 1, day) for day in range(1, 4)]
    keys, schema = [f"C{i}" for i in range(3000)], "ClaimID string, PolicyID string, LoadedAt timestamp"
    for extract in ([(k, p, at[n]) for k in keys[1:] for p, n in (("later", 2), ("first", 1))], [(k, "again", at[0]) for k in keys]):
        _arrivals(spark, extract, schema, f"{root}/landing/raw_claim.parquet")
        lapsed_claims.first_reports_stream(spark, f"{root}/landing", f"{root}/reports", f"{root}/ck")
    reports = spark.read.parquet(f"{root}/reports").collect()
    assert sorted(map(tuple, reports)) == sorted([("C0", "again", at[0]), *((k, "first", at[1]) for k in keys[1:])])
    assert spark.read.format("statestore").load(f"{root}/ck").count() <= keyed_state.BUCKETS
