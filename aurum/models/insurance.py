"""Learned models over the current warehouse state (Spark ML pipelines).

Features are built with the same current-record frames the reports use, so
the joins and aggregations run distributed; training is Spark ML's
(distributed gradient aggregation, k-means).  Every model is fitted on a
seeded random split and scored on the held-out part, and its output carries
the held-out metric beside the predictions.

* ``claim_approval_model``      P(approved) for pending claims.
* ``claim_severity_model``      expected claim amount, for reserving.
* ``renewal_propensity_model``  P(renewed) for active policies near their end.
* ``incident_type_classifier``  incident type from the free-text description.
* ``customer_segmentation``     k-means segments of customers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import (BinaryClassificationEvaluator, ClusteringEvaluator,
                                   MulticlassClassificationEvaluator, RegressionEvaluator)
from pyspark.ml.feature import (HashingTF, IDF, OneHotEncoder, RegexTokenizer, StandardScaler,
                                StringIndexer, VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.functions import cleaners as C
from aurum.functions.gold_rules import CLAIM, clean
from aurum.operators.versions import current_gold, current_rows
from aurum.plans.reports import _age_years
from aurum.session import saved_model, shared_dir
from aurum.sources.landing import read_landing

SEED = 42


def _materialise(df: DataFrame) -> DataFrame:
    """Checkpoint a feature table to the shared folder before several passes over it.

    Fitting runs one job per stage; a reliable checkpoint computes the joins
    once, cuts the lineage, and survives the loss of an executor.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def _encoders(categorical: list[str], numeric: list[str]) -> list:
    """Index and one-hot categorical columns, then assemble with numeric ones."""
    stages = []
    for c in categorical:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}__i", handleInvalid="keep"))
    stages.append(OneHotEncoder(inputCols=[f"{c}__i" for c in categorical],
                                outputCols=[f"{c}__v" for c in categorical],
                                handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=[f"{c}__v" for c in categorical] + numeric,
                                  outputCol="features", handleInvalid="keep"))
    return stages


def _claim_features(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One row per current claim with policy, product, customer and incident features."""
    landed = current_rows(read_landing(spark, landing_dir, CLAIM.landing), CLAIM.key)
    claims = clean(CLAIM, landed.withColumn("decision", F.lower(F.trim("Status"))))
    policies = current_gold(spark, landing_dir, "policy").select(
        F.col("PolicyNo").alias("PolicyID"), "CustomerID", "ProductID",
        F.col("Status").alias("PolicyStatus"), "StartDate", "EndDate")
    products = current_gold(spark, landing_dir, "product").select("ProductID", "Category",
                                                                  "Premium")
    customers = current_gold(spark, landing_dir, "customer").select("CustomerID", "Gender", "DOB")
    incidents = (current_gold(spark, landing_dir, "incident")
                 .groupBy("ClaimID")
                 .agg(F.count(F.lit(1)).alias("incidents"),
                      F.max(C.severity_rank("Severity")).alias("severity")))
    return (claims.join(policies, "PolicyID", "left")
            .join(F.broadcast(products), "ProductID", "left")
            .join(customers, "CustomerID", "left")
            .join(incidents, "ClaimID", "left")
            .select("ClaimID", "ClaimType", "decision", "Amount", "PolicyStatus", "Category",
                    "Gender",
                    F.coalesce("Premium", F.lit(0.0)).alias("premium"),
                    F.coalesce(_age_years(F.col("DOB"), F.col("ClaimDate")).cast("double"),
                               F.lit(0.0)).alias("age"),
                    F.coalesce(F.datediff("ClaimDate", "StartDate").cast("double"),
                               F.lit(0.0)).alias("days_into_policy"),
                    F.coalesce(F.col("incidents").cast("double"), F.lit(0.0)).alias("incidents"),
                    F.coalesce(F.col("severity").cast("double"), F.lit(0.0)).alias("severity"),
                    F.log1p(F.coalesce("Amount", F.lit(0.0))).alias("log_amount")))


def claim_approval_model(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Probability that each undecided claim will be approved, learned from decided claims.

    Claims that are pending, submitted, in review or without a status are undecided.
    """
    feats = _materialise(_claim_features(spark, landing_dir))
    is_decided = F.coalesce(F.col("decision").isin("approved", "rejected", "declined"), F.lit(False))
    decided = (feats.where(is_decided)
               .withColumn("label", (F.col("decision") == "approved").cast("double")))
    pipeline = Pipeline(stages=_encoders(
        ["ClaimType", "PolicyStatus", "Category", "Gender"],
        ["premium", "age", "days_into_policy", "incidents", "severity", "log_amount"])
        + [LogisticRegression(maxIter=50, regParam=0.01, labelCol="label")])
    train, test = decided.randomSplit([0.8, 0.2], seed=SEED)
    model = saved_model(spark, pipeline.fit(train))
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))
    pending = model.transform(feats.where(~is_decided))
    p = vector_to_array("probability")[1]
    return pending.select("ClaimID", p.alias("approval_probability"),
                          (p >= 0.5).alias("predicted_approved"),
                          F.lit(float(auc)).alias("holdout_auc"))


def claim_severity_model(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Expected amount of every claim, from type, product, premium, severity and age.

    The trees learn the logarithm, whose inverse is nearer to a median than to a mean.  One
    factor, learned on the training claims, makes the expected amounts add up to the real ones.
    """
    feats = _materialise(_claim_features(spark, landing_dir))
    pipeline = Pipeline(stages=_encoders(
        ["ClaimType", "Category"], ["premium", "age", "incidents", "severity"])
        + [GBTRegressor(labelCol="log_amount", maxIter=30, maxDepth=4, seed=SEED)])
    train, test = feats.where(F.col("Amount").isNotNull()).randomSplit([0.8, 0.2], seed=SEED)
    model = pipeline.fit(train)
    factor = model.transform(train).agg(F.sum("Amount") / F.sum(F.expm1("prediction"))).first()[0]
    expected = F.expm1("prediction") * factor
    scored_test = model.transform(test).withColumn("pred_amount", expected)
    rmse = RegressionEvaluator(labelCol="Amount", predictionCol="pred_amount",
                               metricName="rmse").evaluate(scored_test)
    scored = model.transform(feats)
    return scored.select("ClaimID", "ClaimType", "Amount",
                         expected.alias("expected_amount"),
                         F.lit(float(rmse)).alias("holdout_rmse"))


def renewal_propensity_model(spark: SparkSession, landing_dir: str,
                             as_of: dt.date = dt.date(2025, 6, 30),
                             horizon_days: int = 90) -> DataFrame:
    """Renewal likelihood of active policies ending within ``horizon_days`` of ``as_of``.

    Trained on policies that ended before ``as_of`` (renewed or not), with
    premium paid, payments, claims, product and holder age as features.  Payments
    and claims count up to ``horizon_days`` before a policy's end, for old policies
    as for those to be scored, so the model never looks past the time of its forecast.
    """
    policies = current_gold(spark, landing_dir, "policy")
    known = policies.where("PolicyNo is not null").select("PolicyNo", F.date_sub("EndDate", horizon_days).alias("cut"))
    products = current_gold(spark, landing_dir, "product").select("ProductID", "Category",
                                                                  "Premium")
    customers = current_gold(spark, landing_dir, "customer").select("CustomerID", "DOB")
    tx = current_gold(spark, landing_dir, "transaction")
    paid = (tx.join(known, "PolicyNo").where(F.col("TransactionDate") <= F.col("cut")).groupBy("PolicyNo")
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.sum(F.col("Amount").try_cast("decimal(38,6)")).cast("double").alias("paid")))
    claims = (current_gold(spark, landing_dir, "claim").withColumnRenamed("PolicyID", "PolicyNo")
              .join(known, "PolicyNo").where(F.col("ClaimDate") <= F.col("cut"))
              .groupBy("PolicyNo").agg(F.count(F.lit(1)).alias("claims")))
    renewed = (read_landing(spark, landing_dir, "raw_renewal").where(F.col("PolicyNo").isNotNull())
               .select("PolicyNo").distinct().withColumn("renewed", F.lit(1.0)))
    feats = (policies.where(F.col("EndDate").isNotNull())
             .join(F.broadcast(products), "ProductID", "left")
             .join(customers, "CustomerID", "left")
             .join(paid, "PolicyNo", "left").join(claims, "PolicyNo", "left")
             .join(renewed, "PolicyNo", "left")
             .select("PolicyNo", "Status", "EndDate", "Category",
                     F.coalesce("Premium", F.lit(0.0)).alias("premium"),
                     F.coalesce(F.col("payments").cast("double"), F.lit(0.0)).alias("payments"),
                     F.coalesce("paid", F.lit(0.0)).alias("paid"),
                     F.coalesce(F.col("claims").cast("double"), F.lit(0.0)).alias("claims"),
                     F.coalesce(_age_years(F.col("DOB"), F.col("EndDate")).cast("double"),
                                F.lit(0.0)).alias("age"),
                     F.coalesce(F.datediff("EndDate", "StartDate").cast("double"),
                                F.lit(0.0)).alias("term_days"),
                     F.coalesce("renewed", F.lit(0.0)).alias("label")))
    feats = _materialise(feats)
    history = feats.where(F.col("EndDate") < F.lit(as_of))
    pipeline = Pipeline(stages=_encoders(
        ["Category"], ["premium", "payments", "paid", "claims", "age", "term_days"])
        + [LogisticRegression(maxIter=50, regParam=0.01, labelCol="label")])
    train, test = history.randomSplit([0.8, 0.2], seed=SEED)
    model = saved_model(spark, pipeline.fit(train))
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))
    due = feats.where((F.col("Status") == "Active")
                      & F.col("EndDate").between(F.lit(as_of),
                                                 F.date_add(F.lit(as_of), horizon_days)))
    p = vector_to_array("probability")[1]
    return model.transform(due).select("PolicyNo", "EndDate", p.alias("renewal_probability"),
                                       F.lit(float(auc)).alias("holdout_auc"))


def incident_type_classifier(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Predict the incident type from its description where the type is missing.

    ``majority_accuracy`` is what always naming the commonest type would reach on the
    same held-out incidents: where ``holdout_accuracy`` is no better, the descriptions
    say nothing about the type and the predictions should not be used.
    """
    incidents = current_gold(spark, landing_dir, "incident").select(
        "IncidentID", "IncidentType", F.coalesce("Description", F.lit("")).alias("text"))
    incidents = _materialise(incidents)
    labelled = incidents.where(F.col("IncidentType").isNotNull())
    indexer = StringIndexer(inputCol="IncidentType", outputCol="label").fit(labelled)
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"\W+"),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=1 << 14),
        IDF(inputCol="tf", outputCol="features"),
        LogisticRegression(maxIter=50, regParam=0.01, family="multinomial")])
    train, test = indexer.transform(labelled).randomSplit([0.8, 0.2], seed=SEED)
    model = saved_model(spark, pipeline.fit(train))
    accuracy = MulticlassClassificationEvaluator(metricName="accuracy").evaluate(
        model.transform(test))
    majority = test.agg(F.avg((F.col("label") == 0).cast("double"))).first()[0]  # 0 is the commonest
    labels = F.array(*[F.lit(x) for x in indexer.labelsArray[0]])
    missing = model.transform(incidents.where(F.col("IncidentType").isNull()))
    return missing.select("IncidentID",
                          F.element_at(labels, F.col("prediction").cast("int") + 1)
                          .alias("predicted_type"),
                          F.lit(float(accuracy)).alias("holdout_accuracy"),
                          F.lit(majority).cast("double").alias("majority_accuracy"))


def customer_segmentation(spark: SparkSession, landing_dir: str, k: int = 5,
                          as_of: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """K-means segments by tenure, products held, premium paid and claims.

    Money and counts enter as logarithms, so that one huge account is not a segment of its
    own.  ``silhouette`` (-1 to 1) tells how well the segments are separated.
    """
    customers = current_gold(spark, landing_dir, "customer").select("CustomerID", "JoinDate")
    policies = current_gold(spark, landing_dir, "policy").select("PolicyNo", "CustomerID",
                                                                 "ProductID")
    held = (policies.where(F.col("CustomerID").isNotNull()).groupBy("CustomerID")
            .agg(F.countDistinct("ProductID").alias("products")))
    tx = current_gold(spark, landing_dir, "transaction")
    paid = (tx.where(F.col("CustomerID").isNotNull()).groupBy("CustomerID")
            .agg(F.sum(F.col("Amount").try_cast("decimal(38,6)")).cast("double").alias("paid")))
    claims = (current_gold(spark, landing_dir, "claim")
              .join(policies.select(F.col("PolicyNo").alias("PolicyID"), "CustomerID"), "PolicyID")
              .groupBy("CustomerID").agg(F.count(F.lit(1)).alias("claims")))
    feats = (customers.join(held, "CustomerID", "left").join(paid, "CustomerID", "left")
             .join(claims, "CustomerID", "left")
             .select("CustomerID",
                     F.coalesce(F.datediff(F.lit(as_of), "JoinDate").cast("double"),
                                F.lit(0.0)).alias("tenure_days"),
                     F.coalesce(F.col("products").cast("double"), F.lit(0.0)).alias("products"),
                     F.coalesce("paid", F.lit(0.0)).alias("premium_paid"),
                     F.coalesce(F.col("claims").cast("double"), F.lit(0.0)).alias("claims")))
    feats = _materialise(feats)
    cols = ["tenure_days", "products", "premium_paid", "claims"]
    logs = {f"{c}__log": F.log1p(F.greatest(c, F.lit(0.0))) for c in cols[1:]}
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["tenure_days", *logs], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="segment")])
    feats = feats.withColumns(logs)
    scored = pipeline.fit(feats).transform(feats)
    silhouette = ClusteringEvaluator(predictionCol="segment").evaluate(scored)
    return scored.select("CustomerID", F.col("segment").cast("int"), *cols, F.lit(silhouette).alias("silhouette"))
