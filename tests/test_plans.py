"""Plan shape: cleaning is one stage in the JVM; filters reach the scan."""

from __future__ import annotations

from aurum.functions.gold_rules import GOLD_SPECS, gold_frame
from aurum.sources.landing import read_landing


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_has_no_shuffle_and_no_python(spark, sf001):
    for spec in GOLD_SPECS.values():
        plan = _plan(gold_frame(spec, read_landing(spark, sf001, spec.landing)))
        assert "Exchange" not in plan
        assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_projection_and_filter_pushdown(spark, sf001):
    from pyspark.sql import functions as F
    raw = read_landing(spark, sf001, "raw_transaction")
    plan = _plan(raw.where(F.col("CustomerID") == "CUS0000000007").select("TransactionID"))
    assert "PushedFilters: [IsNotNull(CustomerID), EqualTo(CustomerID,CUS0000000007)]" in plan
    assert "ReadSchema: struct<TransactionID:string,CustomerID:string>" in plan
