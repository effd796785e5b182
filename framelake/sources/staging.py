"""Read and write the staging CSV files that pass records from detection to the load.

Column order varies by producer, but Spark's CSV reader applies one order to all files. In
multiline mode it also reads each file in a single task. Files are therefore read as text, which
Spark splits into blocks. Each line's fields are reordered to match the record schema using its
file's header, then passed to Spark's CSV parser. This shuffles only one summary row per block.
"""

from typing import NamedTuple

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    SparkSession,
    Window,
    WindowSpec,
)
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from framelake import storage
from framelake.functions.naming import unescape_path
from framelake.functions.validity import null_if_missing
from framelake.operators.joins import (
    broadcast_if_small,
    materialize_join_side,
    estimate_row_bytes,
)
from framelake.schema import RECORD_SCHEMA, to_ddl
from framelake.session import scoped_settings, small_file_settings
from framelake.sources.folders import list_files, read_folder

ROWS_PER_FILE = 2_000_000

# An opening quote is treated as malformed if it is never closed, or if its record exceeds this
# size and the quote closes mid-field. Correctly quoted records have no size limit.
MAX_MISQUOTED_BYTES = 2**20

_BLOCK_KEY = ["escaped_name", "block"]

# Matches a comma and the following field, which may contain quoted commas.
_FIELD_PATTERN = r',((?:"[^"]*+")*+[^,]*+)'

# Matches a line whose last field starts with an unclosed quote.
_UNCLOSED_QUOTE_PATTERN = r'^(?:(?:"[^"]*+")*+(?!")[^,]*+,)*+(?:"[^"]*+")*+"[^"]*+\z'

# For a line that starts inside quotes, matches if the field continues after the closing quote.
_MID_FIELD_QUOTE_PATTERN = r'^[^"]*+"(?:"[^"]*+")*+[^",\r]'

# Quotes are escaped by doubling. Without the second option the parser drops NUL in quoted fields.
_PARSER_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

# from_csv treats this character as a line separator unless it is quoted.
_PARSER_LINE_END = chr(0xFFFF)

# Producers write integer columns with nulls as floats (1.0, 2.0), so these are cast after parsing.
_PARSER_TYPE_OVERRIDES = {"int": "double", "bigint": "string"}

# Matches writer artifacts: marker files, checksums, working folders and incomplete copies.
_WRITER_ARTIFACT_PATTERN = (
    r"(^|/)(_temporary|_spark_metadata|\.spark-staging-[^/]*)/"
    r"|(^|/)(_SUCCESS|\.[^/]*\.(crc|part|tmp|unfinished))\z|\._COPYING_\z"
)

# An export may only overwrite a folder whose entries all match this glob.
_EXPORT_FILES_GLOB = "{part-*.csv,.*.crc,_SUCCESS,_temporary}"


class StagingFiles(NamedTuple):
    """Parsed CSV files.

    ``headers`` contains ``file_name`` and ``missing_columns`` for each file with a header.
    ``rows`` contains ``file_name``, ``modified_at``, ``line_no``, ``is_short`` (fewer fields than
    the header) and the record columns for each data line. Missing or empty fields are null, as
    are numeric fields that do not parse to a finite number.
    """

    headers: DataFrame
    rows: DataFrame


def write_staging(records: DataFrame, folder: str) -> None:
    """Export records as CSV files with a header, overwriting any previous export in the folder.

    Null, NaN and empty strings become empty fields; all other values round-trip unchanged. Raises
    ``FileExistsError`` if the folder contains anything other than a previous export, so a
    mistyped path cannot cause data loss.
    """
    spark = records.sparkSession
    if storage.count_children(spark, folder) > storage.count_children(
        spark, folder, _EXPORT_FILES_GLOB
    ):
        raise FileExistsError(
            f"{folder} holds files that are not an earlier staging export."
        )
    columns = [
        null_if_missing(F.col(name), dtype).alias(name)
        for name, dtype in RECORD_SCHEMA.items()
    ]
    records.select(columns).write.option("maxRecordsPerFile", ROWS_PER_FILE).csv(
        folder,
        mode="overwrite",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def is_staging_file(with_leftovers: bool = False) -> Column:
    """Return a ``file_name`` filter that excludes writer artifacts unless ``with_leftovers`` is set."""
    return F.lit(with_leftovers) | ~F.col("file_name").rlike(_WRITER_ARTIFACT_PATTERN)


def list_staging_files(
    spark: SparkSession, folder: str, with_leftovers: bool = False
) -> DataFrame:
    """List the files that :func:`read_staging` reads, including empty files."""
    return list_files(spark, folder, recursive=True).filter(
        is_staging_file(with_leftovers)
    )


def list_writer_artifacts(spark: SparkSession, folder: str) -> DataFrame:
    """List the writer artifacts that :func:`read_staging` skips by default."""
    return list_files(spark, folder, recursive=True).filter(~is_staging_file())


def read_staging(
    spark: SparkSession,
    folder: str,
    manifest: DataFrame | None = None,
    keep_infinite: bool = False,
    with_leftovers: bool = False,
) -> StagingFiles:
    """Read a single CSV file, or a folder of them recursively. See :func:`parse_lines`."""
    lines = _read_lines(spark, spark.read, folder, is_staging_file(with_leftovers))
    return parse_lines(lines, manifest, keep_infinite)


def stream_staging_lines(
    spark: SparkSession, reader: DataStreamReader, folder: str, mirror: str
) -> DataFrame:
    """Stream lines from incoming files. Pass each micro-batch to :func:`parse_lines`."""
    return _read_lines(spark, reader, folder, is_staging_file(), mirror)


def parse_lines(
    raw_lines: DataFrame, manifest: DataFrame | None = None, keep_infinite: bool = False
) -> StagingFiles:
    """Number the lines of complete CSV files and parse them using each file's header.

    Copying a file resets its modification time. For copied files, pass a ``manifest`` with one
    row per ``file_name`` to supply the original ``modified_at``.
    """
    # Positions depend on the input splits, so checkpoint to keep them stable for downstream steps.
    with scoped_settings(
        raw_lines.sparkSession, small_file_settings(raw_lines.sparkSession)
    ):
        lines = storage.checkpoint(
            raw_lines.withColumn("position", F.monotonically_increasing_id())
        )
    blocks, metrics = _summarize_blocks(lines)
    if metrics["irregular"]:
        irregular_files, _ = materialize_join_side(
            blocks.filter("irregular").select("escaped_name").distinct()
        )
        merged_lines = storage.checkpoint(
            _merge_multiline_records(
                lines.join(irregular_files, "escaped_name", "semi")
            )
        )
        merged_blocks, _ = _summarize_blocks(merged_lines)
        lines = lines.join(irregular_files, "escaped_name", "anti").unionByName(
            merged_lines
        )
        blocks = blocks.join(irregular_files, "escaped_name", "anti").unionByName(
            merged_blocks
        )

    block_metadata = blocks
    if manifest is not None:
        modified_times = manifest.select("file_name", "modified_at")
        block_metadata = blocks.drop("modified_at").join(
            modified_times, "file_name", "left"
        )
    line = _strip_line_ending(F.col("value"))
    schema = to_ddl(
        {
            name: _PARSER_TYPE_OVERRIDES.get(dtype, dtype)
            for name, dtype in RECORD_SCHEMA.items()
        }
    )
    record = F.from_csv(_reorder_fields(line), schema, _PARSER_OPTIONS)
    metadata_columns = ("file_name", "modified_at", "line_no", "is_short")
    parsed_df = (
        lines.drop("modified_at")
        .join(broadcast_if_small(block_metadata, metrics["size"]), _BLOCK_KEY)
        .withColumn("line_no", F.col("position") + F.col("line_offset"))
        .filter(~_is_blank() & (F.col("line_no") > 0))
        .withColumn("is_short", F.size(_split_fields(line)) < F.col("header_width"))
        # The explode blocks predicate pushdown, which would parse the line once per predicate.
        .select(*metadata_columns, F.explode(F.array(record)).alias("record"))
        .selectExpr(
            *metadata_columns,
            *(_cast_column_sql(name, keep_infinite) for name in RECORD_SCHEMA),
        )
    )
    missing_count = len(RECORD_SCHEMA) - F.size(F.array_remove("field_indexes", -1))
    headers = blocks.filter("has_header").select(
        "file_name", missing_count.alias("missing_columns")
    )
    return StagingFiles(headers, parsed_df)


def _read_lines(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    folder: str,
    file_filter: Column,
    mirror: str | None = None,
) -> DataFrame:
    reader = reader.format("text").option("lineSep", "\n")
    lines = read_folder(spark, reader, folder, file_filter, mirror)
    return lines.select(*_BLOCK_KEY, "modified_at", "value")


def _summarize_blocks(lines: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Compute each block's header and the offset that maps its positions to line numbers.

    The offset is only valid for regular blocks, which have one line per record and no blank
    lines between records.
    """
    non_blank_position = F.when(~_is_blank(), F.col("position"))
    blocks = lines.groupBy(*_BLOCK_KEY, "modified_at").agg(
        F.count(non_blank_position).alias("records"),
        F.min(non_blank_position).alias("first"),
        F.max(non_blank_position).alias("last"),
        F.min_by("value", non_blank_position).alias("first_line"),
        F.bool_or(_ends_in_quotes(F.col("value"))).alias("spans_lines"),
    )
    file_window = Window.partitionBy("escaped_name").orderBy("block")
    header = _strip_line_ending(
        F.first("first_line", ignorenulls=True).over(file_window)
    )
    record_count = F.col("records")
    blocks_with_header = blocks.withColumns(
        {
            "header": F.transform(
                _split_fields(header), lambda name: F.btrim(name, F.lit('"'))
            ),
            "records_before": F.sum(record_count).over(file_window) - record_count,
        }
    )
    indexes_sql = ", ".join(
        f"int(array_position(header, '{name}') - 1)" for name in RECORD_SCHEMA
    )
    summary = blocks_with_header.select(
        *_BLOCK_KEY,
        unescape_path(F.col("escaped_name")).alias("file_name"),
        "modified_at",
        (F.col("spans_lines") | (F.col("last") - F.col("first") >= record_count)).alias(
            "irregular"
        ),
        ((F.col("records_before") == 0) & (record_count > 0)).alias("has_header"),
        (F.col("records_before") - F.col("first")).alias("line_offset"),
        F.size("header").alias("header_width"),
        F.expr(f"array({indexes_sql})").alias("field_indexes"),
    )
    size_bytes = F.sum(estimate_row_bytes(summary))
    return storage.checkpoint_with_metrics(
        summary, irregular=F.count_if("irregular"), size=size_bytes
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge multiline records, drop blank lines between records and renumber positions.

    Lines that follow a malformed opening quote are kept as separate records.
    """
    record_key = ["escaped_name", "record"]
    annotated_lines = storage.checkpoint(_with_quote_state(lines))
    closes_mid_field = F.col("open_before") & F.col("value").rlike(
        _MID_FIELD_QUOTE_PATTERN
    )
    record_stats = annotated_lines.dropna(subset="record").groupBy(record_key)
    record_stats = record_stats.agg(
        F.bool_and("open_after").alias("unclosed"),
        F.bool_or(closes_mid_field).alias("misquoted"),
        F.sum(F.octet_length("value")).alias("size"),
    )
    exceeds_misquoted_limit = F.col("misquoted") & (F.col("size") > MAX_MISQUOTED_BYTES)
    malformed_records = record_stats.filter(F.col("unclosed") | exceeds_misquoted_limit)
    annotated_lines = annotated_lines.join(
        materialize_join_side(malformed_records)[0], record_key, "left"
    )
    is_fragment = F.col("record").isNotNull() & F.col("size").isNull()

    fragments = F.sort_array(F.collect_list(F.struct("block", "position", "value")))
    multiline_records = annotated_lines.filter(is_fragment).groupBy(
        *record_key, "modified_at"
    )
    multiline_records = multiline_records.agg(
        fragments[0]["block"].alias("block"),
        fragments[0]["position"].alias("position"),
        F.array_join(fragments["value"], "\n").alias("value"),
    )
    line = F.col("value")
    closed_line = F.when(_ends_in_quotes(line), F.concat(line, F.lit('"'))).otherwise(
        line
    )
    single_line_records = annotated_lines.filter(
        ~is_fragment & ~_is_blank()
    ).withColumn("value", closed_line)
    records = single_line_records.select(lines.columns).unionByName(
        multiline_records.select(lines.columns)
    )
    block_window = Window.partitionBy(_BLOCK_KEY).orderBy("position")
    return records.withColumn("position", F.row_number().over(block_window))


def _with_quote_state(lines: DataFrame) -> DataFrame:
    """Add ``open_before`` and ``open_after`` flags, and a ``record`` number for multiline records.

    A block may start inside or outside quotes. Both cases are evaluated for every block, and the
    actual starting state is then resolved by propagating it through the file's block summaries.
    """
    block_window = Window.partitionBy(_BLOCK_KEY).orderBy("position")
    transitions = [
        _ends_in_quotes(F.concat(F.lit(prefix), "value")) for prefix in ("", '"')
    ]
    line_states = _propagate_quote_state(lines, *transitions, block_window).withColumn(
        "cases",
        F.array(
            *(
                F.struct(
                    F.lag(state_column, 1, bool(initial_state))
                    .over(block_window)
                    .alias("open_before"),
                    F.col(state_column).alias("open_after"),
                )
                for initial_state, state_column in enumerate(("if_closed", "if_open"))
            )
        ),
    )
    opens_quote = [
        ~F.col("cases")[i]["open_before"] & F.col("cases")[i]["open_after"]
        for i in (0, 1)
    ]
    blocks = line_states.groupBy(_BLOCK_KEY).agg(
        F.max_by("cases.open_after", "position").alias("ends"),
        F.array(*map(F.count_if, opens_quote)).alias("openings"),
    )
    file_window = Window.partitionBy("escaped_name").orderBy("block")
    blocks = _propagate_quote_state(
        blocks, F.col("ends")[0], F.col("ends")[1], file_window
    )
    blocks = blocks.withColumn(
        "start", F.lag("if_closed", 1, False).over(file_window).cast("int")
    )
    opening_count = F.get("openings", "start")
    record_offset = (F.sum(opening_count).over(file_window) - opening_count).alias(
        "earlier"
    )
    initial_states, _ = materialize_join_side(
        blocks.select(*_BLOCK_KEY, "start", record_offset)
    )

    open_before, open_after = (
        F.get("cases", "start")[name] for name in ("open_before", "open_after")
    )
    record_number = F.col("earlier") + F.count_if(~open_before & open_after).over(
        block_window
    )
    return line_states.join(initial_states, _BLOCK_KEY).select(
        *lines.columns,
        open_before.alias("open_before"),
        open_after.alias("open_after"),
        F.when(open_before | open_after, record_number).alias("record"),
    )


def _propagate_quote_state(
    df: DataFrame, if_closed: Column, if_open: Column, order: WindowSpec
) -> DataFrame:
    """Accumulate per-row quote state transitions over an ordered window.

    Adds ``if_closed`` and ``if_open``: whether a quote is open after each row, given a closed or
    open initial state. Each row preserves, toggles or resets the state, so the result is the most
    recent reset value, toggled once for each toggle since.
    """
    df = df.withColumns(
        {
            "flips": F.count_if(if_closed & ~if_open).over(order),
            "fixed": F.when(if_closed == if_open, if_closed.cast("int")),
        }
    )
    last_reset = F.last(F.col("fixed") + F.col("flips"), ignorenulls=True).over(order)
    states = {
        name: (F.coalesce(last_reset, F.lit(initial_state)) + F.col("flips")) % 2 == 1
        for initial_state, name in enumerate(("if_closed", "if_open"))
    }
    return df.withColumns(states)


def _is_blank() -> Column:
    return F.ltrim("value", F.lit(" \t\r")) == ""


def _ends_in_quotes(line: Column) -> Column:
    """Check whether a line ends inside a quoted field. Quotes in unquoted fields are ignored."""
    return line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)


def _strip_line_ending(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.rtrim(line, F.lit("\r"))).otherwise(line)


def _split_fields(line: Column) -> Column:
    """Split a line into fields, preserving their quotes."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN)
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def _reorder_fields(line: Column) -> Column:
    def quote_if_needed(field: Column) -> Column:
        needs_quoting = field.contains(_PARSER_LINE_END) & ~field.startswith('"')
        return F.when(needs_quoting, F.concat(F.lit('"'), field, F.lit('"'))).otherwise(
            field
        )

    def reorder(fields: Column) -> Column:
        ordered_fields = F.transform(
            "field_indexes", lambda index: F.get(fields, index)
        )
        return F.array_join(
            F.transform(ordered_fields, quote_if_needed), ",", null_replacement=""
        )

    in_schema_order = F.col("field_indexes") == F.sequence(
        F.lit(0), F.lit(len(RECORD_SCHEMA) - 1)
    )
    # Bind the fields to a lambda argument so the line is split once rather than once per field.
    reordered_line = F.transform(F.array(_split_fields(line)), reorder)[0]
    return F.when(in_schema_order & ~line.contains(_PARSER_LINE_END), line).otherwise(
        reordered_line
    )


def _cast_column_sql(name: str, keep_infinite: bool) -> str:
    field = f"record.{name}"
    sql_by_type = {
        "string": field,
        "double": f"if(abs({field}) {'<=' if keep_infinite else '<'} double('inf'), {field}, NULL)",
        "int": f"try_cast({field} AS int)",
        "bigint": (
            f"coalesce(try_cast(if(contains({field}, '.'), NULL, {field}) AS bigint), "
            f"try_cast(try_cast({field} AS double) AS bigint))"
        ),
    }
    return f"{sql_by_type[RECORD_SCHEMA[name]]} AS {name}"
