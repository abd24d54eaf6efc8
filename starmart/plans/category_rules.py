"""Category labels that go together on businesses, as association rules."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.plans.places import labels_of
from starmart.storage import materialize

SUPPORT = 0.01


def category_rules(businesses: DataFrame, support: float = SUPPORT) -> DataFrame:
    """A rule per set of labels that at least ``support`` of the businesses carry, and label in it.

    Frequent sets come from Spark's parallel FP-growth. There are at most 1/``support``
    times as many frequent labels as a business has, so the rules are few at any size.
    """
    baskets = materialize(businesses.dropDuplicates(["business_id"]).select(labels_of().alias("items")).where(
        F.size("items") > 0), "category_labels")
    n = baskets.count()
    # Half a business below the least count, so that rounding can't shift it.
    least = math.ceil(support * n - 1e-9)
    sets = materialize(FPGrowth(minSupport=min(1.0, max(0.0, (least - .5) / n)) if n else 1.0).fit(baskets).freqItemsets.select(
        F.array_sort("items").alias("items"), "freq"), "frequent_labels")
    rules = sets.where(F.size("items") > 1).select("items", "freq", F.explode("items").alias("consequent")).withColumn(
        "antecedent", F.array_remove("items", F.col("consequent")))
    given = sets.select(F.col("items").alias("antecedent"), F.col("freq").alias("given"))
    alone = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("freq").alias("alone"))
    confidence = F.col("freq") / F.col("given")
    return rules.join(given, "antecedent").join(alone, "consequent").select(
        "antecedent", "consequent", F.col("freq").cast("bigint").alias("businesses"), confidence.alias("confidence"),
        (confidence / (F.col("alone") / n)).alias("lift"))
