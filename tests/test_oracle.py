"""Every job with reference SQL gives the same rows as DuckDB on the same tables."""

from __future__ import annotations

import importlib

import pytest

import oracle

PAIRS = [
    ("aurum.plans.gold", "aurum.plans.gold_sql"),
    ("aurum.plans.reports", "aurum.plans.reports_sql"),
    ("aurum.plans.accounts", "aurum.plans.accounts_sql"),
    ("aurum.plans.privacy", "aurum.plans.privacy_sql"),
    ("aurum.plans.quality", "aurum.plans.quality_sql"),
    ("aurum.plans.merges", "aurum.plans.merges_sql"),
    ("aurum.plans.lifecycle", "aurum.plans.lifecycle_sql"),
    ("aurum.streaming.ingest", "aurum.streaming.ingest_sql"),
    ("aurum.streaming.lapsed_claims", "aurum.streaming.lapsed_claims_sql"),
]


def _cases():
    out = []
    for code, sql in PAIRS:
        sql_mod = importlib.import_module(sql)
        for const in sorted(dir(sql_mod)):
            if const.endswith("_SQL"):
                out.append((code, sql, const))
    return out


@pytest.fixture(scope="module")
def duck(sf001):
    return oracle.duck(sf001)


@pytest.mark.parametrize("code,sql,const", _cases())
def test_matches_reference_sql(spark, duck, sf001, code, sql, const):
    job = getattr(importlib.import_module(code), const[:-4].lower())
    query = getattr(importlib.import_module(sql), const)
    spark_only, sql_only = oracle.compare(job(spark, sf001), duck, query)
    assert not spark_only and not sql_only, (list(spark_only)[:3], list(sql_only)[:3])
