"""Topics: hidden ones are found again, and odd rows have a defined result."""

from __future__ import annotations

from pyspark.sql import functions as F

from aurum.llm.topics import assign_topics


def test_hidden_topics_are_found(spark, sf01):
    notes = spark.read.parquet(f"{sf01}/work_notes.parquet")
    hidden = F.pmod(F.xxhash64("doc_id"), F.lit(10)) == 0
    got = assign_topics(notes.withColumn("topic", F.when(~hidden, F.col("topic"))))
    truth = notes.where(hidden & (F.trim("topic") != "") & F.col("text").isNotNull()).select(
        "doc_id", F.lower(F.trim("topic")).alias("real"))
    right = truth.join(got, "doc_id").agg(F.avg((F.col("real").eqNullSafe(F.col("topic"))).cast("int")), F.count("real")).first()
    assert right[1] >= 10 and right[0] >= 0.8
    assert got.count() == notes.count()


def test_odd_rows(spark):
    schema = "doc_id long, text string, topic string"
    rows = [(1, "cow goat field", " Farm\t"), (2, "ship port crane", "PORT"), (3, "goat field goat", None), (4, None, None),
            (5, "12 34 !", " "), (6, "goat field goat", ""), (7, None, "farm"), (8, "ship " * 200_000, None), (None, "port", None)]
    got = {r.doc_id: (r.topic, r.is_given) for r in assign_topics(spark.createDataFrame(rows, schema)).collect()}
    assert got == {1: ("farm", True), 2: ("port", True), 3: ("farm", False), 4: (None, False), 5: (None, False),
                   6: ("farm", False), 7: ("farm", True), 8: ("port", False), None: ("port", False)}
    one = assign_topics(spark.createDataFrame(rows[:1] + rows[2:4], schema)).collect()
    assert {r.doc_id: r.topic for r in one} == {1: "farm", 3: "farm", 4: None}
    assert {r.topic for r in assign_topics(spark.createDataFrame(rows[2:4], schema)).collect()} == {None}
    assert assign_topics(spark.createDataFrame([], schema)).count() == 0
