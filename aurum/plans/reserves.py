"""The reserve for claims that are not approved yet, and how far chance may move it.

The reserve follows the chain-ladder rule: each claim month is carried forward by the
growth that earlier months showed at the same age.  Its range comes from a Poisson
bootstrap: in each of many draws every claim counts 0, 1, 2 ... times.  The counts are
hashes of the claim, the draw and the seed, so they need no second pass, don't depend
on partitions, and repeat after a lost task.  Only sums per draw, claim month and age
are shuffled, whose number does not grow with the claims.
"""

from __future__ import annotations

import datetime as dt
import math
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.functions import cleaners as C
from aurum.plans.accounts import _decided_claims
from aurum.session import saved
from aurum.sources.landing import read_landing


def _poisson(hashed: Column) -> Column:
    """A Poisson count of mean 1 from a 64-bit hash, by the inverse of its distribution."""
    reached = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(16)))
    count = F.lit(len(reached))
    for k in reversed(range(len(reached))):
        limit = min(int((reached[k] - 0.5) * 2.0 ** 64), 2 ** 63 - 1)
        count = F.when(hashed <= F.lit(limit).cast("long"), F.lit(k)).otherwise(count)
    return count


def _chain_ladder(last_month: int):
    """The reserve of one draw from its sums per claim month and age; ships to workers by value."""

    def reserve(cells: pd.DataFrame) -> pd.DataFrame:
        months, row = np.unique(cells["month"].to_numpy(), return_inverse=True)
        ages = last_month - months  # the age every claim month has reached
        paid = np.zeros((len(months), int(ages.max()) + 1))
        np.add.at(paid, (row, cells["age"].to_numpy()), cells["amount"].to_numpy())
        paid = paid.cumsum(axis=1)
        growth = np.ones(paid.shape[1])
        for age in range(paid.shape[1] - 1):
            older = ages > age
            before = paid[older, age].sum()
            growth[age] = paid[older, age + 1].sum() / before if before else 1.0
        to_come = np.cumprod(growth[::-1])[::-1]
        latest = paid[np.arange(len(months)), ages]
        return pd.DataFrame({"draw": cells["draw"].iloc[:1], "approved": latest.sum(),
                             "reserve": (latest * (to_come[ages] - 1)).sum()})

    return reserve


def reserve_uncertainty(spark: SparkSession, landing_dir: str, as_of: dt.date = dt.date(2025, 6, 30),
                        draws: int = 400, seed: int = 1) -> DataFrame:
    """Approved amounts, the reserve as of a day, and the 5th and 95th percentile of the reserve."""
    landed = read_landing(spark, landing_dir, "raw_claim").where(C.utc_date("LoadedAt") <= F.lit(as_of))
    month = F.year("claim_month") * 12 + F.month("claim_month")
    approved = saved(_decided_claims(landed).where("Status = 'Approved' and Amount is not null")
                     .select("ClaimID", month.alias("month"), F.col("months_to_decision").alias("age"), "Amount"), "approved-claims")
    real = approved.groupBy(F.lit(0).alias("draw"), "month", "age").agg(F.sum("Amount").cast("double").alias("amount"))
    cents = F.round(F.col("Amount").cast("double") * 100)  # whole numbers add up alike in any order
    drawn = (approved.select("ClaimID", "month", "age", cents.alias("cents"), F.explode(F.sequence(F.lit(1), F.lit(draws))).alias("draw"))
             .withColumn("hashed", F.xxhash64("ClaimID", "draw", F.lit(seed)))
             .groupBy("draw", "month", "age").agg((F.sum(F.col("cents") * _poisson(F.col("hashed"))) / 100).alias("amount")))
    results = (real.unionByName(drawn).groupBy("draw")
               .applyInPandas(_chain_ladder(as_of.year * 12 + as_of.month), "draw int, approved double, reserve double"))
    is_real, none = F.col("draw") == 0, F.lit(0.0)
    limits = F.percentile(F.when(~is_real, F.col("reserve")), F.array(F.lit(0.05), F.lit(0.95)))
    return (results.agg(F.max(F.when(is_real, F.col("approved"))).alias("approved"),
                        F.max(F.when(is_real, F.col("reserve"))).alias("reserve"), limits.alias("limits"))
            .select(F.lit(as_of).alias("as_of"), F.coalesce("approved", none).alias("approved"), F.coalesce("reserve", none).alias("reserve"),
                    F.coalesce(F.col("limits")[0], none).alias("reserve_low"), F.coalesce(F.col("limits")[1], none).alias("reserve_high")))
