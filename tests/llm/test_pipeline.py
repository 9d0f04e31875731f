"""One row of every group of near copies, whatever the ids."""

from __future__ import annotations

from corpus_pipeline import keep_one_of_each_group


def test_repeated_reused_and_null_ids(spark):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(40)) for x in "abcd")
    rows = [(1, c), (1, c), (3, a), (5, a), (5, b), (None, d), (None, d), (None, a), (7, None), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(1, c), (3, a), (5, b), (None, d), (7, None), (8, "")], key=str)
