"""Known secrets and false alarms, from the verdicts of several reviewers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def known_findings(notes: DataFrame, verdicts: DataFrame, test_share: int = 20) -> DataFrame:
    """Per reviewed stretch of a text: its ``value``, ``is_secret`` by majority, ``verdicts`` and ``split``.

    ``notes`` has doc_id and text, ``verdicts`` doc_id, start, end (characters from 0, end exclusive) and
    label.  Verdicts other than "secret" and "false alarm" count for nothing, and so do stretches that
    don't fit their text or whose verdicts are tied.  About ``test_share`` per cent of the values are for
    testing ("test"), the others for training; a value is never in both.
    """
    label = F.regexp_replace(F.lower("label"), r"^\s+|\s+$", "")
    counted = (verdicts.where("doc_id IS NOT NULL").groupBy("doc_id", "start", "end")
               .agg(F.count(F.when(label == "secret", 1)).alias("secret"), F.count(F.when(label == "false alarm", 1)).alias("harmless"))
               .where("secret != harmless"))
    value = F.substring("text", (F.col("start") + 1).cast("int"), (F.col("end") - F.col("start")).cast("int"))
    return (counted.join(notes.select("doc_id", "text"), "doc_id")
            .where((F.col("start") >= 0) & (F.col("start") < F.col("end")) & (F.col("end") <= F.length("text")))
            .select("doc_id", "start", "end", value.alias("value"), (F.col("secret") > F.col("harmless")).alias("is_secret"),
                    (F.col("secret") + F.col("harmless")).alias("verdicts"))
            .withColumn("split", F.when(F.pmod(F.xxhash64("value"), F.lit(100)) < test_share, "test").otherwise("train")))


def labelled_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reviewed findings in the staff's notes."""
    return known_findings(*(spark.read.parquet(f"{data_dir}/{x}.parquet") for x in ("work_notes", "secret_findings")))
