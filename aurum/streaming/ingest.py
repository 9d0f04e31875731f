"""Structured Streaming jobs over the landing tables.

The landing folder is read as a file stream (new extract files become new
micro-batches, in arrival order).  Results go to versioned gold tables:

* ``stream_upsert``: each micro-batch is cleaned and merged by key into a
  gold table with "later LoadedAt wins".  The micro-batch id is stored in the
  table version it creates, so a batch replayed after a restart is skipped:
  the sink is idempotent and the checkpoint gives exactly-once results.
* ``claim_status_stream``: per-claim state (latest status, amount, time and
  number of distinct versions) kept by ``keyed_state``; the
  updated states of each batch are merged into the gold table.
* ``lapse_alerts_stream``: per-policy state of the last status; an alert row
  is appended (file sink, exactly-once) when a policy moves from Active to an
  inactive status.
* ``daily_totals_stream``: each transaction counts once, by its first row;
  rows landing eight or more days after their date are counted as dropped.
  Days whose lateness limit has passed are final.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.functions import cleaners as C
from aurum.functions.gold_rules import GOLD_SPECS, TRANSACTION, with_loaded_at
from aurum.operators.versions import current_rows
from aurum.plans.merges import transaction_table
from aurum.session import hadoop_fs, run_dir
from aurum.sources.landing import landing_path, read_landing
from aurum.sources.warehouse import Table, Warehouse
from aurum.streaming.keyed_state import follow_versions


def landing_stream(spark: SparkSession, landing_dir: str, name: str,
                   max_files_per_trigger: int = 256) -> DataFrame:
    """A landing table as a file stream (its files, in arrival order).

    The table is one Parquet file, or a folder to which every extract adds files.
    """
    schema = read_landing(spark, landing_dir, name).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    fs, path = hadoop_fs(spark, landing_path(landing_dir, name))
    if fs.getFileStatus(path).isDirectory():
        return stream.parquet(landing_path(landing_dir, name))
    return stream.option("pathGlobFilter", f"{name}.parquet").parquet(landing_dir)


def _already_applied(table: Table, query_id: str, batch_id: int) -> bool:
    changes = (v.parameters for v in table.refresh().versions())
    return any(x.get("streamQuery") == query_id and x["streamBatch"] >= batch_id for x in changes)


def merge_latest(table: Table, batch: DataFrame, key: str, order_by: str,
                 parameters: dict) -> None:
    """Copy-on-write merge of one batch: the later ``order_by`` wins per key."""
    merged = batch
    latest = table.latest()
    if latest.num_rows:
        merged = table.read().unionByName(batch)
    table.overwrite(current_rows(merged, key, order_by), mode="enforce", operation="STREAMING UPDATE",
                    parameters=parameters)


def run_to_end(writer, checkpoint: str) -> None:
    """Start a stream over everything available now and wait for it to finish."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


# --------------------------------------------------------------- ingest
def stream_upsert(spark: SparkSession, landing_dir: str, table: Table,
                  checkpoint: str, query_id: str = "transaction_ingest") -> Table:
    """Ingest raw_transaction into the gold table by key, restartable."""
    stream = landing_stream(spark, landing_dir, "raw_transaction")
    cleaned = with_loaded_at(TRANSACTION, stream)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if _already_applied(table, query_id, batch_id):
            return
        merge_latest(table, batch, "TransactionID", "LoadedAt",
                     {"streamQuery": query_id, "streamBatch": batch_id})

    run_to_end(cleaned.writeStream.foreachBatch(apply), checkpoint)
    return table.refresh()


def transaction_stream_ingest(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Gold transactions maintained from the landing stream by upsert."""
    root = run_dir(spark, "tx-stream")
    table = transaction_table(Warehouse(spark, root))
    return stream_upsert(spark, landing_dir, table, f"{root}/_checkpoints/ingest").read()


# ---------------------------------------------------------- claim status
CLAIM_OUT = ("ClaimID string, Status string, Amount double, last_loaded_at timestamp, "
             "versions long")


def _claim_step():
    """The step from a claim's state to its next, built here so it ships to workers by value."""

    def fold(rows: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
        """Each claim's latest version, and how many there have been."""
        seen = rows["is_new"].astype("int64")
        if "versions" in rows:
            seen = seen.where(rows["is_new"], rows["versions"]).astype("int64")
        last = rows.assign(versions=seen.groupby(rows["code"]).cumsum()).drop_duplicates("code", keep="last")
        changed = last[last["is_new"]].rename(columns={"LoadedAt": "last_loaded_at"})
        return (last[["ClaimID", "Status", "Amount", "LoadedAt", "versions"]],
                changed[["ClaimID", "Status", "Amount", "last_loaded_at", "versions"]])

    return fold


def claim_status_stream(spark: SparkSession, landing_dir: str, table: Table,
                        checkpoint: str, query_id: str = "claim_status") -> Table:
    stream = landing_stream(spark, landing_dir, "raw_claim")
    spec = GOLD_SPECS["claim"]
    cleaned = with_loaded_at(spec, stream).select("ClaimID", "Status", "Amount", "LoadedAt")
    states = follow_versions(cleaned, "ClaimID", _claim_step(), CLAIM_OUT, "update")

    def apply(batch: DataFrame, batch_id: int) -> None:
        if _already_applied(table, query_id, batch_id):
            return
        merge_latest(table, batch, "ClaimID", "last_loaded_at",
                     {"streamQuery": query_id, "streamBatch": batch_id})

    run_to_end(states.writeStream.outputMode("update").foreachBatch(apply), checkpoint)
    return table.refresh()


def claim_status_stream_upsert(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each claim's latest status and amount, maintained from the claim stream."""
    root = run_dir(spark, "claim-stream")
    wh = Warehouse(spark, root)
    wh.create_namespace("gold")
    table = wh.table("gold.claim_status")
    table.create(CLAIM_OUT)
    return claim_status_stream(spark, landing_dir, table, f"{root}/_checkpoints/claims").read()


# --------------------------------------------------------- lapse alerts
ALERT_OUT = "PolicyNo string, lapsed_at timestamp, previous_loaded_at timestamp"


def _lapse_step():
    """The step from a policy's state to its next, built here so it ships to workers by value."""

    def lapse(rows: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
        """Each policy's last status, and an alert for each Active -> inactive step of its versions."""
        before = rows.shift()
        lapsed = (rows["code"] == before["code"]) & (before["Status"] == "Active") & (rows["Status"] == "Inactive")
        alerts = pd.DataFrame({"PolicyNo": rows["PolicyNo"], "lapsed_at": rows["LoadedAt"],
                               "previous_loaded_at": before["LoadedAt"]})[lapsed]
        return rows.drop_duplicates("code", keep="last")[["PolicyNo", "LoadedAt", "Status"]], alerts

    return lapse


def lapse_alerts_stream(spark: SparkSession, landing_dir: str, alerts_path: str,
                        checkpoint: str) -> DataFrame:
    stream = landing_stream(spark, landing_dir, "raw_policy")
    statuses = stream.select("PolicyNo", C.policy_status("Status").alias("Status"), "LoadedAt")
    alerts = follow_versions(statuses, "PolicyNo", _lapse_step(), ALERT_OUT, "append")
    run_to_end(alerts.writeStream.outputMode("append").format("parquet")
               .option("path", alerts_path), checkpoint)
    return spark.read.schema(ALERT_OUT).parquet(alerts_path)


def policy_lapse_alerts_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Alerts for policies moving from Active to an inactive status."""
    root = run_dir(spark, "lapse-stream")
    return lapse_alerts_stream(spark, landing_dir, f"{root}/alerts", f"{root}/_checkpoints/lapse")


# ---------------------------------------------------------- daily totals
TOTALS = "TransactionDate date, tx_count bigint, amount_sum double, late_dropped bigint"
LATENESS_DAYS = 8


def daily_totals_batch(batch: DataFrame, seen: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Per-date partial totals of one batch's first-seen transactions, and their ids."""
    first = current_rows(batch.withColumn("__neg", -F.unix_micros("LoadedAt")),
                         "TransactionID", "__neg").drop("__neg")
    if seen is not None:
        first = first.join(seen, "TransactionID", "left_anti")
    dated = first.where(F.col("TransactionDate").isNotNull())
    deadline = F.unix_date(F.date_add("TransactionDate", LATENESS_DAYS)).cast("long") * 86_400_000_000
    on_time = F.unix_micros("LoadedAt") < deadline
    totals = (dated.groupBy("TransactionDate")
              .agg(F.count(F.when(on_time, 1)).alias("tx_count"),
                   F.sum(F.when(on_time, F.col("Amount").try_cast("decimal(38,6)")))
                   .alias("amount_sum"),
                   F.count(F.when(~on_time, 1)).alias("late_dropped")))
    return totals, first.select("TransactionID")


def daily_totals_stream(spark: SparkSession, landing_dir: str, totals: Table,
                        seen: str, checkpoint: str,
                        query_id: str = "daily_totals") -> Table:
    """Add each micro-batch to ``totals``; the ids counted so far are kept in the folder ``seen``.

    Ids carry the batch that counted them.  A batch that stopped before its totals were
    published runs again and disregards its own ids, so it is neither lost nor counted twice.
    """
    stream = landing_stream(spark, landing_dir, "raw_transaction")
    cleaned = with_loaded_at(TRANSACTION, stream)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if _already_applied(totals, query_id, batch_id):
            return
        fs, path = hadoop_fs(spark, seen)
        known = None
        if fs.exists(path):
            known = (spark.read.schema("TransactionID string, batch long").parquet(seen)
                     .where(F.col("batch") < batch_id).select("TransactionID"))
        part, ids = daily_totals_batch(batch, known)
        merged = part
        if totals.latest().num_rows:
            old = totals.read().withColumn("amount_sum",
                                           F.col("amount_sum").try_cast("decimal(38,6)"))
            merged = old.unionByName(part)
        merged = (merged.groupBy("TransactionDate")
                  .agg(F.sum("tx_count").alias("tx_count"),
                       F.sum("amount_sum").cast("double").alias("amount_sum"),
                       F.sum("late_dropped").alias("late_dropped")))
        ids.withColumn("batch", F.lit(batch_id)).write.mode("append").partitionBy("batch").parquet(seen)
        totals.overwrite(merged, mode="enforce", operation="STREAMING UPDATE",
                         parameters={"streamQuery": query_id, "streamBatch": batch_id,
                                     "finalThrough": _final_day(batch)})

    run_to_end(cleaned.writeStream.foreachBatch(apply), checkpoint)
    return totals.refresh()


def _final_day(batch: DataFrame) -> str | None:
    """The last transaction date whose lateness limit has passed (batch clock)."""
    latest = batch.agg(F.max("LoadedAt")).first()[0]
    if latest is None:
        return None
    return (latest.date() - dt.timedelta(days=LATENESS_DAYS)).isoformat()


def transaction_stream_daily_totals(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Streaming daily premium totals, rows eight or more days late set aside."""
    root = run_dir(spark, "totals-stream")
    wh = Warehouse(spark, root)
    wh.create_namespace("gold")
    totals = wh.table("gold.daily_totals")
    totals.create(TOTALS)
    result = daily_totals_stream(spark, landing_dir, totals, f"{root}/seen", f"{root}/_checkpoints/totals")
    return result.read().where(F.col("tx_count") + F.col("late_dropped") > 0)

