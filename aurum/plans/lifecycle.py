"""What happened to each policy, and how long policies last.

* ``policy_timeline``: every dated event of a policy in one numbered list.
* ``policy_lapse_survival``: the share of policies not yet lapsed, by age
  (Kaplan-Meier curves).

Both group by policy, whose rows are bounded by the life of one contract.  The
survival curves are then computed from counts per category and day of age.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aurum.functions import cleaners as C
from aurum.functions.gold_rules import POLICY, with_loaded_at
from aurum.operators.versions import current_gold
from aurum.plans.accounts import MONEY
from aurum.sources.landing import read_landing


def _events(df: DataFrame, kind: str, day: str, record: str, amount: Column | None = None) -> DataFrame:
    return df.where(F.col(day).isNotNull()).select(
        "PolicyNo", F.col(day).alias("event_date"), F.lit(kind).alias("event_type"), F.col(record).alias("record_id"),
        (F.lit(None) if amount is None else amount).cast("double").alias("amount"))


def policy_timeline(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Cover, payments, claims, incidents and renewals of every known policy, in order of date.

    ``paid_to_date`` adds up the payments so far, refunds included.  Events without a date
    and events of unknown policies are left out.
    """
    policies = current_gold(spark, landing_dir, "policy")
    claims = (current_gold(spark, landing_dir, "claim").withColumnRenamed("PolicyID", "PolicyNo")
              .select("ClaimID", "PolicyNo", "ClaimDate", "Amount"))
    incidents = (current_gold(spark, landing_dir, "incident").select("IncidentID", "ClaimID", "IncidentDate")
                 .join(claims.select("ClaimID", "PolicyNo"), "ClaimID"))
    amount = F.col("Amount")
    happened = (_events(current_gold(spark, landing_dir, "transaction"), "payment", "TransactionDate", "TransactionID", amount)
                .unionByName(_events(claims, "claim", "ClaimDate", "ClaimID", amount))
                .unionByName(_events(incidents, "incident", "IncidentDate", "IncidentID"))
                .unionByName(_events(current_gold(spark, landing_dir, "renewal"), "renewal", "RenewalDate", "RenewalID", amount))
                .join(policies.select("PolicyNo"), "PolicyNo", "left_semi"))
    cover = (_events(policies, "start", "StartDate", "PolicyNo")
             .unionByName(_events(policies, "end", "EndDate", "PolicyNo")))
    in_turn = Window.partitionBy("PolicyNo").orderBy("event_date", "event_type", "record_id")
    so_far = in_turn.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    paid = F.sum(F.when(F.col("event_type") == "payment", amount.try_cast(MONEY))).over(so_far)
    return happened.unionByName(cover).select(
        "PolicyNo", F.row_number().over(in_turn).cast("long").alias("event_no"), "event_date", "event_type", "record_id",
        "amount", F.coalesce(paid.cast("double"), F.lit(0.0)).alias("paid_to_date"))


def policy_lapse_survival(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Share of policies that have not lapsed at each age in days, per product category.

    A policy is watched from the day it is first active until its cover ends or the data
    do.  Policies still running then count as at risk up to that age, not as lapsed.
    """
    versions = with_loaded_at(POLICY, read_landing(spark, landing_dir, POLICY.landing))
    activated = F.min(F.when(F.col("Status") == "Active", F.col("LoadedAt"))).over(Window.partitionBy("PolicyNo"))
    is_lapse = (F.col("Status") == "Inactive") & (F.col("LoadedAt") > F.col("activated"))
    policies = (versions.withColumn("activated", activated).where("activated is not null").groupBy("PolicyNo")
                .agg(C.utc_date(F.min("activated")).alias("day0"),
                     C.utc_date(F.min(F.when(is_lapse, F.col("LoadedAt")))).alias("lapse"),
                     F.max_by(F.struct("EndDate", "ProductID"), "LoadedAt").alias("last")))
    newest = versions.agg(C.utc_date(F.max("LoadedAt")).alias("newest"))  # one row
    watched = (policies.join(F.broadcast(newest))
               .select("day0", "lapse", "last.ProductID", F.least("last.EndDate", "newest").alias("until")).where("until >= day0"))
    lapsed = F.coalesce(F.col("lapse") <= F.col("until"), F.lit(False))
    products = current_gold(spark, landing_dir, "product").select("ProductID", F.col("Category").alias("category"))
    ages = (watched.select("ProductID", lapsed.alias("lapsed"), F.datediff(F.when(lapsed, F.col("lapse")).otherwise(F.col("until")), "day0").alias("age"))
            .join(F.broadcast(products), "ProductID", "left")
            .groupBy("category", "age").agg(F.count(F.lit(1)).alias("n"), F.count_if("lapsed").alias("lapsed")))
    older = Window.partitionBy("category").orderBy(F.desc("age"))
    younger = Window.partitionBy("category").orderBy("age")
    return (ages.withColumn("at_risk", F.sum("n").over(older)).where("lapsed > 0")
            .select("category", "age", "at_risk", "lapsed",
                    F.product(1 - F.col("lapsed") / F.col("at_risk")).over(younger).alias("surviving")))
