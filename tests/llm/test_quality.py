"""Rule counts against plain loops; verdicts and importance against labels."""

from __future__ import annotations

import os
import re
from collections import Counter

from pyspark.sql import functions as F

from aurum.llm.importance import resample, resampled_documents
from aurum.llm.quality_rules import MEASURES, document_quality, judge_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def check(rows, texts):
    for r in rows:
        want = plain(texts[r.doc_id])
        assert tuple(r[name] for name in MEASURES) == want
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r.kept and r.base_failed)


def test_counts_on_odd_rows(spark):
    # Made-up texts: repeated lines and windows, symbols, other white space, nulls.
    texts = dict(enumerate([None, "", " \n ", "a b c a b c", "x\nx\n x\nx\n", "é|è # ñ\x0bü ö", "a a a a",
                            "one two three\none two three", "word " * 100_000, "# $ % " * 40]))
    df = spark.createDataFrame([(k, v, 1) for k, v in texts.items()], "doc_id long, text string, kept int")
    rows = judge_documents(df).collect()
    assert len(rows) == len(texts)
    check(rows, texts)
    assert judge_documents(df.limit(0)).count() == 0


def test_other_alphabets_are_not_shouting(spark):
    # Made-up texts: Cyrillic letters with one acronym, and one in capitals throughout.
    words = [f"слово{chr(1072 + i % 32)}{chr(1072 + i // 32)}" for i in range(80)]
    loud = [f"WORD{chr(65 + i % 26)}{chr(65 + i // 26)}" for i in range(80)]
    df = spark.createDataFrame([(1, " ".join(["USB", *words])), (2, " ".join(loud)), (3, " ".join(["USB"] * 3 + words))],
                               "doc_id long, text string")
    assert {r.doc_id: r.kept for r in judge_documents(df).collect()} == {1: True, 2: False, 3: True}


def test_whole_table_against_labels(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{path}/documents.parquet")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{path}/labels.parquet").collect()}
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = document_quality(spark, path).collect()
    assert len(rows) == len(texts)
    check(rows, texts)
    long = [r for r in rows if r.doc_id in labels and not r.base_failed]
    assert all(r.kept for r in long if labels[r.doc_id] == 1)
    assert not any(r.kept for r in long if labels[r.doc_id] == 0)


def test_importance_on_held_out_labels(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = spark.read.parquet(f"{path}/documents.parquet")
    labels = spark.read.parquet(f"{path}/labels.parquet")
    out = resample(docs, labels.where("quality = 1 and doc_id % 2 = 0"), 0.85)
    assert abs(out.where("kept").count() - 0.85 * docs.count()) <= 1
    held = out.join(labels.where("doc_id % 2 = 1"), "doc_id")
    share = {r.quality: r.s for r in held.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("s")).collect()}
    assert share[1] > 0.95 and share[0] < 0.3


def test_importance_of_odd_rows(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, "a b"), (3, "a b"), (None, "c")], "doc_id long, text string")
    assert resample(df, df.where("doc_id = 3"), 0.5).count() == 5
    assert resample(df.limit(0), df, 0.5).count() == 0
    assert resampled_documents(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).count() == 200


def test_rows_without_ids_are_drawn_one_by_one(spark):
    df = spark.range(400).selectExpr("if(id % 2 = 0, id, null) AS doc_id", "'same words in each' AS text")
    kept = resample(df, df.where("doc_id = 2"), 0.5).where("kept")
    assert abs(kept.count() - 200) <= 1
    assert 50 < kept.where("doc_id IS NULL").count() < 150
