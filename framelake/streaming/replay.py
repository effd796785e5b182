"""Replay historical data through a stream, e.g. for a backfill or a test run."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from framelake.session import scoped_settings

NUM_DELIVERIES = 3


def deliveries(
    df: DataFrame, arrival_col: str, count: int = NUM_DELIVERIES
) -> Iterator[DataFrame]:
    """Split ``df`` into up to ``count`` similarly sized batches, ordered by a non-null column."""
    quantiles = [i / count for i in range(1, count)]
    boundaries = df.agg(
        F.percentile_approx(arrival_col, quantiles).cast("array<string>")
    ).first()[0]
    remaining_df = df
    for boundary_str in dict.fromkeys(boundaries or []):
        # As strings, timestamps without a time zone round-trip through Python unchanged.
        boundary = F.lit(boundary_str).cast(df.schema[arrival_col].dataType)
        yield remaining_df.filter(F.col(arrival_col) <= boundary)
        remaining_df = df.filter(F.col(arrival_col) > boundary)
    yield remaining_df


def replay_rows(
    df: DataFrame,
    arrival_col: str,
    source_dir: str,
    start_query: Callable[[DataFrame], StreamingQuery],
) -> None:
    """Append batches to ``source_dir``, resuming the query and awaiting completion after each."""
    spark = df.sparkSession
    # Every state partition commits in every micro-batch, so default to one partition per core.
    shuffle_settings = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    for batch_df in deliveries(df, arrival_col):
        batch_df.write.mode("append").parquet(source_dir)
        with scoped_settings(spark, shuffle_settings):
            query = start_query(spark.readStream.schema(df.schema).parquet(source_dir))
        query.awaitTermination()
