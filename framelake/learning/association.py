"""Association rules for classes that co-occur in a video window."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framelake import storage
from framelake.functions.validity import is_named_video
from framelake.schema import WINDOW_KEY

_RULES_SCHEMA = "antecedent string, consequent string, baskets bigint, rule_confidence double, lift double"


def mine_class_rules(
    detections: DataFrame,
    min_baskets: int = 3,
    min_support_pct: float = 1,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Mine rules with FP-growth. A basket is the set of class names in one video window.

    A rule's classes must co-occur in at least ``min_baskets`` baskets and ``min_support_pct``
    percent of all baskets. Its ``antecedent`` is a sorted, ``|``-delimited list of class names.
    """
    labeled = detections.filter(is_named_video() & F.col("class_name").isNotNull())
    windows = labeled.groupBy(*WINDOW_KEY).agg(
        F.collect_set("class_name").alias("items")
    )
    baskets, metrics = storage.checkpoint_with_metrics(windows.select("items"))
    basket_count = metrics["rows"]
    min_count = max(min_baskets, math.ceil(basket_count * min_support_pct / 100))
    if basket_count < min_count:
        return storage.empty(detections.sparkSession, _RULES_SCHEMA)

    # MLlib rounds up when converting support to a count. Subtracting 0.5 gives exactly min_count.
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / basket_count, minConfidence=min_confidence
    )
    return fp_growth.fit(baskets).associationRules.select(
        F.array_join(F.sort_array("antecedent"), "|").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        F.rint(F.col("support") * basket_count).cast("bigint").alias("baskets"),
        F.col("confidence").alias("rule_confidence"),
        "lift",
    )
