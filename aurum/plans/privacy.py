"""Erase personal data that the retention limit no longer allows to be kept."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.operators.maintenance import vacuum
from aurum.operators.versions import current_gold
from aurum.plans.gold import load_gold_from_dir
from aurum.session import run_dir
from aurum.sources.warehouse import Table, Warehouse

PERSONAL = ("FullName", "DOB", "Email", "Phone")


def customers_past_retention(policies: DataFrame, cutoff: dt.date) -> DataFrame:
    """The CustomerID of everyone with policies that all ended before ``cutoff``.

    A policy without an end date keeps its customer, and so does having no policy.
    """
    ended = F.coalesce(F.col("EndDate") < F.lit(cutoff), F.lit(False))
    return (policies.where("CustomerID is not null").groupBy("CustomerID")
            .agg(F.min(ended).alias("all_ended")).where("all_ended").select("CustomerID"))


def erase(table: Table, due: DataFrame) -> DataFrame:
    """Null the ``PERSONAL`` columns of the customers in ``due``, in the table and its past.

    The result is published as a new version and the data of all older versions is
    deleted, so no file holds an erased value.  Only this application's own files can be deleted;
    if there are others, an error names them once the new version is in place.  Running it again
    changes no row.
    """
    rows = table.read().join(due.withColumn("due", F.lit(True)), "CustomerID", "left")
    table.overwrite(rows.withColumns({name: F.when(F.col("due").isNull(), F.col(name)) for name in PERSONAL}).drop("due"),
                    mode="enforce", operation="ERASE", parameters={"columns": ", ".join(PERSONAL)})
    vacuum(table, retention_hours=0, force=True)
    if left := table.latest().parameters["left"]:
        raise RuntimeError(f"older data was written by another application and must be deleted in {table.data_dir}: {left}")
    return table.read()


def customer_data_erasure(spark: SparkSession, landing_dir: str, cutoff: dt.date = dt.date(2023, 1, 1)) -> DataFrame:
    """The gold customer table after erasing everyone whose policies all ended before ``cutoff``."""
    root = run_dir(spark, "customer-erasure")
    load_gold_from_dir(spark, landing_dir, root, "customer")
    return erase(Warehouse(spark, root).table("gold.customer"),
                 customers_past_retention(current_gold(spark, landing_dir, "policy"), cutoff))
