"""Exact medians for groups of any size.

Spark's built-in ``median`` collects all distinct values of a group in one task. Here, repeated
histogram passes narrow each group to the bin containing the median, until few enough rows remain
to sort. Each pass shuffles only bin counts and, for a smooth distribution, reduces the candidate
rows by a factor of several thousand.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framelake.operators.joins import materialize_join_side

MAX_SORT_ROWS = 100_000
NUM_BINS = 4096

_SEARCH_KEY = ("key", "side")


def exact_median(
    df: DataFrame,
    key_column: str,
    value_column: str,
    sortable_rows: int = MAX_SORT_ROWS,
    bins: int = NUM_BINS,
) -> DataFrame:
    """Return each key with the ``median`` of its finite values, omitting keys that have none.

    For an even count, the two middle values are located separately and then averaged.
    """
    values = df.select(
        F.col(key_column).alias("of"), F.col(value_column).cast("double").alias("value")
    )
    values = values.filter(F.col("value").isNotNull())
    range_stats = [
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.count("*").alias("n"),
    ]
    median_ranks = F.array(F.shiftright(F.col("n") + 1, 1), F.shiftright("n", 1) + 1)
    search_ranges = (
        values.groupBy(F.col("of").alias("key"))
        .agg(*range_stats)
        .select("*", F.posexplode(median_ranks).alias("side", "rank"))
    )

    low, high = F.col("low"), F.col("high")
    too_large = (F.col("n") > sortable_rows) & (low < high)
    in_range = F.col("of").eqNullSafe(F.col("key")) & F.col("value").between(low, high)
    # Once a range is small enough, each distinct value gets its own bin.
    bin_key = F.when(too_large, F.width_bucket("value", low, high, bins)).otherwise(
        F.col("value")
    )
    preceding_count = F.sum("n").over(
        Window.partitionBy(*_SEARCH_KEY).orderBy("bin")
    ) - F.col("n")
    needs_refinement = True
    while needs_refinement:
        search_ranges, metrics = materialize_join_side(
            search_ranges, unfinished=F.count_if(too_large)
        )
        needs_refinement = metrics["unfinished"] > 0
        search_ranges = (
            values.join(search_ranges, in_range)
            .groupBy(*_SEARCH_KEY, "rank", bin_key.alias("bin"))
            .agg(*range_stats)
            .withColumn("rank", F.col("rank") - preceding_count)
            .filter(F.col("rank").between(1, F.col("n")))
            .drop("bin")
        )
    return search_ranges.groupBy(F.col("key").alias(key_column)).agg(
        F.avg("low").alias("median")
    )
