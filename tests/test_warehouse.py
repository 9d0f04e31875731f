"""Versioned tables: schema modes, time travel, restore, vacuum and failed writes."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from aurum.operators import maintenance as M


def _base(spark):
    return spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", None)], "id string, amount double")


CASES = {
    "reordered": lambda b: b.select("amount", "id"),
    "renamed_case": lambda b: b.select(F.col("id").alias("ID"), "amount"),
    "missing": lambda b: b.select("id"),
    "extra": lambda b: b.withColumn("note", F.lit("x")),
    "type_conflict": lambda b: b.withColumn("amount", F.col("amount").cast("string")),
    "empty": lambda b: b.where(F.lit(False)),
}

EXPECTED = {  # (outcome, schema) per case and mode
    ("reordered", "enforce"): ("ok", "id string, amount double"),
    ("reordered", "merge"): ("ok", "id string, amount double"),
    ("reordered", "replace"): ("ok", "amount double, id string"),
    ("renamed_case", "enforce"): ("ok", "id string, amount double"),
    ("renamed_case", "replace"): ("ok", "ID string, amount double"),
    ("missing", "enforce"): ("ok", "id string, amount double"),
    ("missing", "replace"): ("ok", "id string"),
    ("extra", "enforce"): ("error", "id string, amount double"),
    ("extra", "merge"): ("ok", "id string, amount double, note string"),
    ("type_conflict", "enforce"): ("error", "id string, amount double"),
    ("type_conflict", "merge"): ("error", "id string, amount double"),
    ("type_conflict", "replace"): ("ok", "id string, amount string"),
    ("empty", "enforce"): ("ok", "id string, amount double"),
}


def test_csv_landing_round_trip(spark, scratch, sf001):
    from aurum.plans.gold import load_gold_from_csv, load_gold_from_dir
    csv = f"{scratch}/csv-{uuid.uuid4().hex[:8]}"
    (spark.read.parquet(f"{sf001}/raw_customer.parquet").drop("LoadedAt")
     .write.option("header", "true").option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").option("emptyValue", "").csv(csv))
    from_csv = load_gold_from_csv(spark, csv, f"{scratch}/c1-{uuid.uuid4().hex[:8]}", "customer", multiline=True)
    from_parquet = load_gold_from_dir(spark, sf001, f"{scratch}/c2-{uuid.uuid4().hex[:8]}",
                                      "customer")
    assert from_csv.schema == from_parquet.schema
    assert from_csv.count() == from_parquet.count()
    assert M.same_rows(from_csv.where("FullName IS NOT NULL AND FullName <> ''"),
                       from_parquet.where("FullName IS NOT NULL AND FullName <> ''"))


def test_large_csv_files_are_split(spark, scratch):
    from aurum.sources.landing import read_landing_csv
    path = f"{scratch}/large-{uuid.uuid4().hex[:8]}"
    spark.range(200_000).selectExpr("id", "'0080' AS code").coalesce(1).write.option("header", "true").csv(path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "400k")
    rows = read_landing_csv(spark, path)
    assert rows.rdd.getNumPartitions() > 3
    assert rows.where("code = '0080'").count() == 200_000
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)
