"""Raking against its own targets, and the sample against the shares asked for."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from aurum.llm.mixing import DIMENSIONS, mix_documents, rake


def test_rake_meets_all_targets(spark):
    cells = spark.createDataFrame([(a, b, float(1 + 7 * i * j % 50)) for i, a in enumerate("xyz") for j, b in enumerate("pq")],
                                  "source string, lang string, tokens double")
    want = {"source": {"x": 0.5, "y": 0.3, "z": 0.2}, "lang": {"p": 0.6, "q": 0.4}}
    frames = {k: spark.createDataFrame([*v.items(), ("absent", 0.0)], "value string, target double") for k, v in want.items()}
    out = rake(cells, frames)
    for name, shares in want.items():
        got = {r[name]: r.s for r in out.groupBy(name).agg(F.sum("share").alias("s")).collect()}
        assert all(abs(got[k] - v) < 1e-5 for k, v in shares.items())


def test_sample_shares(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "documents.parquet"))
    shares = spark.createDataFrame([("en", 0.4), ("fr", 0.2), ("de", 0.2), ("es", 0.2)], "value string, target double")
    kept = mix_documents(docs, {"lang": shares}).where("kept")
    tokens = {r.lang: r.n for r in kept.groupBy("lang").agg(F.sum(F.length("text")).alias("n")).collect()}
    assert abs(tokens["en"] / sum(tokens.values()) - 0.4) < 0.05


def test_small_source_does_not_shrink_the_sample(spark):
    rows = [(i, "w " * 1000, f"s{i % 4 * (i % 3 > 0)}", "en") for i in range(600)] + [(600, "w w", None, "en")]
    out = mix_documents(spark.createDataFrame(rows, "doc_id long, text string, source string, lang string"))
    mean = {r.source: r for r in out.groupBy("source").agg(F.avg("probability").alias("p"), F.first("shares").alias("shares")).collect()}
    share = {k: r.p * sum(x[2] == k for x in rows) / 600 for k, r in mean.items() if k}
    assert abs(sum(share.values()) - 0.9) < 1e-3 and mean[None].p == 1
    assert mean["s0"].p < mean["s1"].p <= 1
    assert all(abs(mean[k].shares.source.reached - v / 0.9) < 1e-3 for k, v in share.items())
    assert mean[None].shares.source.asked > mean[None].shares.source.reached > 0


def test_rake_converges_after_a_slow_start(spark):
    part = 1e-5
    cells = spark.createDataFrame([("x", "p", 0.5 - part), ("x", "q", part), ("y", "p", part), ("y", "q", 0.5 - part)],
                                  "source string, lang string, tokens double")
    want = {"source": {"x": 0.7, "y": 0.3}, "lang": {"p": 0.5, "q": 0.5}}
    out = rake(cells, {k: spark.createDataFrame([*v.items()], "value string, target double") for k, v in want.items()}).collect()
    for name, shares in want.items():
        assert all(abs(sum(r.share for r in out if r[name] == k) - v) < 1e-5 for k, v in shares.items())
    assert out[0].gap < 1e-5


def test_contradicting_targets_are_told(spark):
    cells = spark.createDataFrame([("x", "p", 1.0), ("y", "q", 1.0)], "source string, lang string, tokens double")
    want = {"source": [("x", 0.9), ("y", 0.1)], "lang": [("p", 0.5), ("q", 0.5)]}
    out = rake(cells, {k: spark.createDataFrame(v, "value string, target double") for k, v in want.items()})
    assert abs(out.first().gap - 0.4) < 1e-6


def test_odd_rows(spark):
    rows = [(1, "a b", "s", "en", 1), (1, "a b", "s", "en", 1), (2, None, None, None, 2), (None, "x | y", "s", None, 3), (3, "", "t", "fr", 4)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, kept int")
    out = mix_documents(df).collect()
    assert len(out) == 5 and all(0 <= r.probability <= 1 and r.kept is not None for r in out)
    assert set(DIMENSIONS) <= set(out[0].asDict())
    assert mix_documents(df.limit(0)).count() == 0
