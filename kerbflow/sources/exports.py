"""Read CSV exports as numbered lines and parse them into records by field position."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    current_timestamp,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    transform,
    trim,
    when,
    xxhash64,
)

from kerbflow.functions.values import (
    all_not_null,
    finite_or_null,
    first_null_column,
    is_safe_to_cast,
    parse_utc_timestamp,
    with_columns_no_pushdown,
)
from kerbflow.operators.joins import join_lookup
from kerbflow.schema import NUMBER_FIELDS, RECORD_FIELDS, TEXT_FIELDS
from kerbflow.sources.messages import encode_record
from kerbflow.workspace import checkpointed

HEADER_LINE = 1

# Fast path: nearly every line has three unquoted text fields followed by only digits, decimal
# points, minus signs and commas. It can be split on commas and cast without further validation.
_PLAIN_LINE = r'\A[^",]*,[^",]*,[^",]*,[-.,0123456789]*\z'

# Spark's CSV reader returns null for both empty and missing fields, but an empty ID is valid.
# The remaining lines are therefore tokenized with a regex, which distinguishes the two cases.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD_AFTER_COMMA = rf',((?:"{_QUOTED_CONTENT}"?)?[^,]*+)'
_QUOTED_AND_REST = rf'"({_QUOTED_CONTENT})"?([^,]*+)'


def read_export_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Read the CSV files at ``paths`` as numbered lines matching ``schema.EXPORT_LINES``.

    ``file_id`` is a hash of the file path. Large files stay split across tasks: each split's
    starting line number is derived from the cumulative line count of the preceding splits.
    """
    split_key = ["file_id", "split_start"]
    # Checkpoint because a rescan may produce different splits if executors are added or removed.
    lines = checkpointed(
        spark.read.text(list(paths)).select(
            xxhash64("_metadata.file_path").alias("file_id"),
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("position"),
            col("value").alias("line_text"),
        )
    )
    split_stats = lines.groupBy(*split_key).agg(
        count("*").alias("lines"), F.min("position").alias("first")
    )
    running_total = F.sum("lines").over(
        Window.partitionBy("file_id").orderBy("split_start")
    )
    offsets = split_stats.select(
        *split_key, (running_total - col("lines") - col("first")).alias("shift")
    )
    line_no = (col("position") + col("shift") + HEADER_LINE).alias("line_no")
    return join_lookup(lines, offsets, split_key).select(
        "file_id", line_no, "line_text"
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the record's ten columns, parsed by position, and the line's ``field_count``.

    Text fields are unquoted but otherwise unchanged. Missing fields and numbers that are not
    finite decimals become null. Fields after the tenth are ignored.
    """
    line = col("line_text")
    fields = when(line.rlike(_PLAIN_LINE), split(line, ",")).otherwise(
        _split_and_validate_fields(line)
    )
    new_columns = {"field_count": least(size("fields"), lit(len(RECORD_FIELDS)))}
    for index, name in enumerate(RECORD_FIELDS.values()):
        data_type = "double" if name in NUMBER_FIELDS else "string"
        new_columns[name] = expr(f"try_cast(get(fields, {index}) AS {data_type})")
    parsed = with_columns_no_pushdown(
        lines.withColumn("fields", fields), new_columns
    ).drop("fields")
    return parsed.withColumns({name: finite_or_null(name) for name in NUMBER_FIELDS})


def drop_headers(lines: DataFrame) -> DataFrame:
    """Drop the first line of each file, regardless of its content."""
    return lines.filter(col("line_no") != HEADER_LINE)


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Return the parsed lines whose seven numeric fields are all present and finite."""
    return parse_lines(drop_headers(lines)).filter(all_not_null(*NUMBER_FIELDS))


def route_lines(lines: DataFrame) -> DataFrame:
    """Return each non-header line with either a message ``payload`` or a rejection ``reason``.

    Only rejected lines keep their text; ``field_name`` names their first invalid numeric field.
    """
    now = current_timestamp()
    is_valid = all_not_null(*NUMBER_FIELDS)
    reason = (
        when(trim("line_text") == "", "blank")
        .when(col("field_count") < len(RECORD_FIELDS), "too_few_fields")
        .otherwise("bad_number")
    )
    return parse_lines(drop_headers(lines)).select(
        "file_id",
        "line_no",
        now.alias("ingest_time"),
        when(is_valid, encode_record(now)).alias("payload"),
        when(~is_valid, col("line_text")).alias("line_text"),
        when(~is_valid, reason).alias("reason"),
        first_null_column(*NUMBER_FIELDS).alias("field_name"),
    )


def select_messages(routed: DataFrame) -> DataFrame:
    """Select the messages from ``route_lines`` output, timestamped with the current time.

    The file ID and line number become the partition and offset that identify a message in a
    folder topic. Kafka assigns its own.
    """
    envelope = col("file_id").alias("topic_partition"), col("line_no").alias(
        "topic_offset"
    )
    return routed.filter("field_name IS NULL").select(
        *envelope, "ingest_time", "payload"
    )


def select_rejects(routed: DataFrame) -> DataFrame:
    return routed.filter("field_name IS NOT NULL").drop("ingest_time", "payload")


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return invalid non-header lines with their rejection reason and first invalid field."""
    return select_rejects(route_lines(lines))


def lines_to_messages(lines: DataFrame) -> DataFrame:
    """Convert each valid line to a message."""
    return select_messages(route_lines(lines))


def with_valid_event_time(records: DataFrame) -> DataFrame:
    """Parse ``time_text`` into ``event_time`` and drop records with an invalid timestamp."""
    parsed = with_columns_no_pushdown(
        records, {"event_time": parse_utc_timestamp("time_text")}
    )
    return parsed.filter(col("event_time").isNotNull())


def _split_and_validate_fields(line: Column) -> Column:
    """Split any line into unquoted fields, nulling numbers a cast would parse too leniently."""

    def unquote(field: Column) -> Column:
        content, suffix = (
            regexp_extract(field, _QUOTED_AND_REST, group) for group in (1, 2)
        )
        unescaped = concat(replace(content, lit('""'), lit('"')), suffix)
        return when(field.startswith('"'), unescaped).otherwise(field)

    def validate(field: Column, index: Column) -> Column:
        return when((index < len(TEXT_FIELDS)) | is_safe_to_cast(field), field)

    raw_fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD_AFTER_COMMA), 1)
    return transform(transform(raw_fields, unquote), validate)
