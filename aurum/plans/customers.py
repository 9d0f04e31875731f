"""What customers hold together, and regional figures that are safe to publish.

* ``product_bundles``: frequent sets of products (Spark ML's parallel FP-growth).
* ``private_regional_statistics``: customers and premium per city with
  differential privacy.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.operators.versions import current_gold, current_rows
from aurum.session import saved
from aurum.sources.landing import read_landing


def frequent_sets(baskets: DataFrame, min_share: float) -> DataFrame:
    """Sets of two or more products held by at least two and ``min_share`` of the ``baskets`` (column items)."""
    total = baskets.count()
    support = max(min_share, 1.5 / max(total, 1))  # rounded up to whole baskets, so two at least
    sets = saved(FPGrowth(minSupport=min(support, 1.0)).fit(baskets).freqItemsets.where("freq > 1")
                 .select(F.array_sort("items").alias("products"), F.col("freq").alias("customers"))
                 .withColumn("share", F.col("customers") / F.lit(total)), "product-sets")
    single = sets.where("size(products) = 1").select(F.col("products")[0].alias("item"), F.col("share").alias("alone"))
    return (sets.where("size(products) > 1").withColumn("item", F.explode("products")).join(single, "item")
            .groupBy("products", "customers", "share").agg(F.product("alone").alias("by_chance"))
            .select("products", "customers", "share", (F.col("share") / F.col("by_chance")).alias("lift")))


def product_bundles(spark: SparkSession, landing_dir: str, min_share: float = 0.002) -> DataFrame:
    """All sets of products that at least ``min_share`` of the customers hold, with their lift.

    A lift above 1 means that the products are held together more often than by chance.
    """
    policies = current_rows(read_landing(spark, landing_dir, "raw_policy"), "PolicyNo")
    baskets = (policies.where("CustomerID is not null and ProductID is not null")
               .groupBy("CustomerID").agg(F.collect_set("ProductID").alias("items")).select("items"))
    return frequent_sets(saved(baskets, "baskets"), min_share)


def _noise(epsilon: float, cap: int):
    """Adds whole-numbered noise to both figures of a city; built here so it ships to workers by value."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chance = np.random.default_rng()  # seeded by the operating system, never by us
        for rows in batches:
            for name, reach in (("customers", 1), ("paid", cap)):
                stop = -math.expm1(-epsilon / 2 / reach)
                noise = chance.geometric(stop, len(rows)) - chance.geometric(stop, len(rows))
                rows[name] = (rows[name] + noise).astype("float64")
            yield rows

    return add


def private_regional_statistics(spark: SparkSession, landing_dir: str, epsilon: float = 1.0, cap: int = 1_000_000,
                                min_customers: int = 50) -> DataFrame:
    """Customers and premium paid per city, with noise that hides any single customer.

    A customer counts in one city and adds between 0 and ``cap`` to its premium, which bounds
    what one person can change.  Each figure gets noise for half of ``epsilon`` (the difference
    of two geometric draws).  Cities whose noisy number of customers is below ``min_customers``
    are not published, since their name alone could give somebody away.  The noise is drawn
    once and written, so reading the result again reveals nothing more.
    """
    paid = (current_gold(spark, landing_dir, "transaction").where("CustomerID is not null")
            .groupBy("CustomerID").agg(F.sum("Amount").alias("paid")))
    bounded = F.round(F.least(F.greatest(F.coalesce("paid", F.lit(0.0)), F.lit(0.0)), F.lit(float(cap)))).cast("long")
    cities = (current_gold(spark, landing_dir, "customer").where("City is not null").select("CustomerID", "City")
              .join(paid, "CustomerID", "left").groupBy("City")
              .agg(F.count(F.lit(1)).alias("customers"), F.sum(bounded).alias("paid")))
    noisy = cities.mapInPandas(_noise(epsilon, cap), "City string, customers double, paid double")
    return saved(noisy.where(F.col("customers") >= min_customers), "regional-statistics")
