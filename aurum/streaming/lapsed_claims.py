"""Alerts on claims that are reported soon after their policy lapsed.

Three streams, each with its own checkpoint and file sink, so that a restart neither
loses nor repeats a row:

1. policies become lapses (``ingest.lapse_alerts_stream``);
2. claims become first reports: the state remembers which claims are known;
3. lapses and first reports are joined by policy.  Either side may run ahead; a
   watermark on both drops the rows that can no longer meet a partner.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.session import run_dir
from aurum.streaming.ingest import ALERT_OUT, landing_stream, lapse_alerts_stream, run_to_end
from aurum.streaming.keyed_state import follow_versions

REPORT = "ClaimID string, PolicyID string, reported_at timestamp"
ALERT = "ClaimID string, PolicyNo string, lapsed_at timestamp, reported_at timestamp"


def _first_report_step():
    """The step that tells new claims from known ones, built here so it ships to workers by value."""

    def first_report(rows: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
        first = rows.drop_duplicates("code")
        reports = first[first["is_new"]].rename(columns={"LoadedAt": "reported_at"})
        return first[["ClaimID", "LoadedAt"]], reports[["ClaimID", "PolicyID", "reported_at"]]

    return first_report


def first_reports_stream(spark: SparkSession, landing_dir: str, path: str, checkpoint: str) -> None:
    """Append every new claim to the folder ``path``, as it was when it first landed."""
    claims = landing_stream(spark, landing_dir, "raw_claim").select("ClaimID", "PolicyID", "LoadedAt")
    reports = follow_versions(claims, "ClaimID", _first_report_step(), REPORT, "append")
    run_to_end(reports.writeStream.outputMode("append").format("parquet").option("path", path), checkpoint)


def lapsed_claims_stream(spark: SparkSession, landing_dir: str, root: str, window_days: int = 60) -> DataFrame:
    """Bring the alert table under ``root`` up to date with the landing tables, and return it."""
    lapse_alerts_stream(spark, landing_dir, f"{root}/lapses", f"{root}/_checkpoints/lapses")
    first_reports_stream(spark, landing_dir, f"{root}/reports", f"{root}/_checkpoints/reports")
    lapses = spark.readStream.schema(ALERT_OUT).parquet(f"{root}/lapses").withWatermark("lapsed_at", "1 day")
    reports = spark.readStream.schema(REPORT).parquet(f"{root}/reports").withWatermark("reported_at", "1 day")
    # The days of an interval follow the session's clock changes; the exact limit is in seconds.
    soon = (F.col("PolicyID") == F.col("PolicyNo")) & (F.col("reported_at") >= F.col("lapsed_at")) & (
        F.col("reported_at") <= F.col("lapsed_at") + F.expr(f"INTERVAL '{window_days + 1}' DAY"))
    exact = F.unix_micros("reported_at") - F.unix_micros("lapsed_at") <= window_days * 86_400_000_000
    alerts = reports.join(lapses, soon & exact).select("ClaimID", "PolicyNo", "lapsed_at", "reported_at")
    run_to_end(alerts.writeStream.outputMode("append").format("parquet").option("path", f"{root}/alerts"),
               f"{root}/_checkpoints/alerts")
    return spark.read.schema(ALERT).parquet(f"{root}/alerts")


def claim_after_lapse_stream(spark: SparkSession, landing_dir: str, window_days: int = 60) -> DataFrame:
    """Claims first reported at most ``window_days`` days of 24 hours after a lapse of their policy."""
    return lapsed_claims_stream(spark, landing_dir, run_dir(spark, "lapsed-claims"), window_days)
