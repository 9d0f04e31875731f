"""Which claims stand close to refused ones.

Claims are linked to their policy's customer and agent.  A random walk starts at
refused claims and returns to one with a fixed probability at every step; the
share of time it spends at a claim ranks the others (personalised PageRank).

Only customers and agents need values that are improved in rounds: a claim's
share follows from those of its customer and agent.  Claims with the same customer
and agent behave alike, so the rounds work on one row per such pair.  Every round
solves for customers given the agents and then for agents given the customers,
which shrinks the error at least threefold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.operators.versions import current_rows
from aurum.session import saved, shared_dir
from aurum.sources.landing import read_landing

REFUSED = ("rejected", "declined")


def _solve(pairs: DataFrame, side: str, other: str, level: DataFrame | None, stay: float, start: float) -> DataFrame:
    """(``side``, flow): what each ``side`` node sends along one link, given the flow of the ``other`` side."""
    rows = pairs.where(F.col(side).isNotNull())
    rows = (rows.withColumn("flow", F.lit(0.0)) if level is None
            else rows.join(level, other, "left").fillna(0.0, ["flow"]))
    per_link = F.lit(stay * stay) * F.col("claims") / F.col("links")
    received = F.sum(per_link * F.col("flow") + F.lit(stay * start) * F.col("refused") / F.col("links"))
    return rows.groupBy(side).agg((received / (F.sum("claims") - F.sum(per_link))).alias("flow"))


def walk_shares(claims: DataFrame, restart: float = 0.15, tolerance: float = 1e-3) -> DataFrame:
    """``score`` of every claim in ``claims`` (ClaimID, CustomerID, AgentID, refused) that was not refused.

    Rounds end when no agent's value changes by more than ``tolerance`` of itself.  Claims with
    neither customer nor agent are left out; all scores are 0 if no other claim was refused.
    """
    shared_dir(claims.sparkSession)
    links = F.col("CustomerID").isNotNull().cast("int") + F.col("AgentID").isNotNull().cast("int")
    claims = claims.withColumn("links", links).where("links > 0")
    pairs = (claims.groupBy("CustomerID", "AgentID", "links")
             .agg(F.count(F.lit(1)).alias("claims"), F.count_if("refused").alias("refused")).checkpoint())
    others = claims.where(~F.col("refused")).select("ClaimID", "CustomerID", "AgentID")
    refused = pairs.agg(F.sum("refused")).first()[0]
    if not refused:
        return others.withColumn("score", F.lit(0.0))
    stay, start, agents, moved = 1 - restart, restart / refused, None, 1.0
    while moved > tolerance:
        customers = _solve(pairs, "CustomerID", "AgentID", agents, stay, start)
        newer = _solve(pairs, "AgentID", "CustomerID", customers, stay, start).checkpoint()
        if agents is not None:
            change = F.when(F.col("flow") > 0, F.abs(F.col("flow") - F.col("old")) / F.col("flow")).otherwise(0.0)
            moved = newer.join(agents.withColumnRenamed("flow", "old"), "AgentID").agg(F.max(change)).first()[0] or 0.0
        agents = newer
    customers = _solve(pairs, "CustomerID", "AgentID", agents, stay, start)
    return (others.join(customers.withColumnRenamed("flow", "by_customer"), "CustomerID", "left")
            .join(agents.withColumnRenamed("flow", "by_agent"), "AgentID", "left").fillna(0.0, ["by_customer", "by_agent"])
            .select("ClaimID", "CustomerID", "AgentID", (F.lit(stay) * (F.col("by_customer") + F.col("by_agent"))).alias("score")))


def claim_fraud_network(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Claims that were not refused, scored by closeness to refused ones through customers and agents."""
    said = F.lower(F.regexp_replace("Status", r"^\s+|\s+$", ""))
    claims = current_rows(read_landing(spark, landing_dir, "raw_claim"), "ClaimID").select(
        "ClaimID", F.col("PolicyID").alias("PolicyNo"), F.coalesce(said.isin(*REFUSED), F.lit(False)).alias("refused"))
    policies = current_rows(read_landing(spark, landing_dir, "raw_policy"), "PolicyNo")
    linked = claims.join(policies.select("PolicyNo", "CustomerID", "AgentID"), "PolicyNo").drop("PolicyNo")
    return walk_shares(saved(linked, "claim-network"))
