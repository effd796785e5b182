"""Register the detection table in the catalog so it can be queried by name in SQL."""

from pyspark.sql import SparkSession

from framelake import storage
from framelake.schema import to_ddl
from framelake.sources.table import PARTITION_COLUMNS, STORAGE_SCHEMA


def table_name(database: str, table: str = "detections") -> str:
    return f"{_quote_identifier(database)}.{_quote_identifier(table)}"


def register_table(
    spark: SparkSession,
    database: str,
    location: str,
    database_location: str | None = None,
    table: str = "detections",
) -> str:
    """Create an external table at ``location``, recover its partitions and return its name.

    The database and table are only created if missing, so this is safe to call after every load.
    Because the table is external, dropping it does not delete the data files.
    """
    qualified_name = table_name(database, table)
    location = storage.qualify_path(spark, location)
    storage.make_folder(spark, location)
    location_clause = (
        f"LOCATION {_quote_literal(database_location)}" if database_location else ""
    )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} {location_clause}"
    )
    if spark.catalog.tableExists(qualified_name):
        _validate_table_location(spark, qualified_name, location)
    spark.sql(
        f"CREATE EXTERNAL TABLE IF NOT EXISTS {qualified_name} ({to_ddl(STORAGE_SCHEMA)}) USING parquet "
        f"PARTITIONED BY ({', '.join(PARTITION_COLUMNS)}) LOCATION {_quote_literal(location)}"
    )
    recover_partitions(spark, qualified_name)
    return qualified_name


def recover_partitions(spark: SparkSession, qualified_name: str) -> None:
    """Recover partitions and refresh the table so newly written files are visible to SQL."""
    spark.catalog.recoverPartitions(qualified_name)
    spark.catalog.refreshTable(qualified_name)


def _validate_table_location(
    spark: SparkSession, qualified_name: str, location: str
) -> None:
    location_row = (
        spark.sql(f"DESCRIBE TABLE EXTENDED {qualified_name}")
        .filter("col_name = 'Location'")
        .first()
    )
    if (
        location_row is None
        or storage.qualify_path(spark, location_row["data_type"]) != location
    ):
        raise ValueError(
            f"{qualified_name} already exists and is not the table at {location}."
        )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
