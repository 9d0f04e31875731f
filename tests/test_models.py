"""The models learn what can be learnt and score every row they should."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from aurum.models import insurance
from aurum.sources.landing import read_landing


@pytest.fixture(scope="module")
def landing() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_approval_learns_and_scores_every_undecided_claim(spark, landing, scratch):
    """Decisions are made up for the test: claims of a type whose name has an "o" are rejected."""
    folder = f"{scratch}/decided"
    for name in ("raw_policy", "raw_product", "raw_customer", "raw_incident"):
        read_landing(spark, landing, name).write.parquet(f"{folder}/{name}.parquet")
    claims, status = read_landing(spark, landing, "raw_claim"), F.lower(F.trim("Status"))
    made_up = F.when(F.lower("ClaimType").contains("o"), "Declined").otherwise("Approved")
    claims = claims.withColumn("Status", F.when(status.isin("approved", "rejected", "declined"), made_up)
                               .otherwise(F.col("Status")))
    claims.write.parquet(f"{folder}/raw_claim.parquet")
    scored = insurance.claim_approval_model(spark, folder).cache()
    assert scored.first().holdout_auc > 0.9
    last = claims.groupBy("ClaimID").agg(F.max_by(F.struct("Status"), "LoadedAt").alias("last"))
    undecided = last.where("coalesce(lower(trim(last.Status)) not in ('approved', 'declined'), true)")
    assert scored.count() == undecided.count()


def test_severity_adds_up_and_covers_claims_without_amount(spark, landing):
    scored = insurance.claim_severity_model(spark, landing).cache()
    known = scored.where("Amount is not null").agg(F.avg("Amount"), F.avg("expected_amount"), F.stddev("Amount"),
                                                   F.first("holdout_rmse")).first()
    assert known[3] < known[2]
    assert abs(known[1] / known[0] - 1) < 0.1
    assert scored.where("Amount is null and expected_amount > 0").count() == scored.where("Amount is null").count() > 0


def test_renewal_scores_are_probabilities(spark, landing):
    spark.range(3).observe(Observation(), F.count("*")).collect()  # a session that observes can't be sent to tasks
    scored = insurance.renewal_propensity_model(spark, landing).cache()
    assert scored.count() > 0 and scored.where("renewal_probability not between 0 and 1").count() == 0


def test_segments_are_not_single_accounts(spark, landing):
    sizes = insurance.customer_segmentation(spark, landing).groupBy("segment").agg(
        F.count("*").alias("n"), F.first("silhouette").alias("s")).collect()
    assert len(sizes) == 5 and min(r.n for r in sizes) > 10 and sizes[0].s > 0.2
