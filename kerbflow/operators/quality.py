"""Data quality reports for the feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count_if,
    explode,
    from_json,
    inline,
    json_object_keys,
    lit,
    lower,
    map_keys,
    struct,
    when,
)

from kerbflow.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    add_seconds,
    floor_time,
    micros_between,
)
from kerbflow.operators.filters import SPEED_CAP_KMH, has_speed, has_vehicle_and_time
from kerbflow.operators.quantiles import exact_percentiles
from kerbflow.schema import MESSAGE_TYPES, NUMBER_FIELDS, RECORD_FIELDS
from kerbflow.sources.exports import HEADER_LINE, parse_lines
from kerbflow.sources.messages import is_complete, parse_messages
from kerbflow.workspace import checkpointed


def message_health(
    messages: DataFrame, seconds: int = MINUTE, ceiling: float = SPEED_CAP_KMH
) -> DataFrame:
    """Count, per window, the messages valid for each monitor and the rejected ones by reason.

    ``messages`` may be a streaming DataFrame.
    """
    readable = col("readable")
    speed = col("speed_kmh")
    return (
        parse_messages(messages)
        .groupBy(floor_time("ingest_time", seconds).alias("window_start"))
        .agg(
            F.count("*").alias("messages"),
            count_if(~readable).alias("unreadable"),
            count_if(readable & speed.isNull()).alias("no_speed"),
            count_if(speed > ceiling).alias("over_ceiling"),
            count_if(speed <= ceiling).alias("within_ceiling"),
            count_if(is_complete()).alias("complete"),
            count_if(is_complete() & (speed <= ceiling)).alias(
                "complete_within_ceiling"
            ),
        )
    )


def profile_message_fields(messages: DataFrame, seconds: int = HOUR) -> DataFrame:
    """Count parseable ``messages`` per window and top-level JSON key, including null-valued keys.

    A key's ``status`` is ``declared``, ``wrong_case`` if it differs from a schema field only by
    case, or ``unknown``. Nearly all messages have the same keys, so key arrays are counted before
    being exploded.
    """
    payload_json = col("payload").cast("string")
    payload_map = from_json(payload_json, "map<string,string>")
    # json_object_keys is faster, but returns null for messages containing an unquoted NaN.
    keys = coalesce(json_object_keys(payload_json), map_keys(payload_map))
    field_name = col("field_name")
    declared_fields = list(MESSAGE_TYPES)
    status = (
        when(field_name.isin(declared_fields), "declared")
        .when(lower(field_name).isin(declared_fields), "wrong_case")
        .otherwise("unknown")
    )
    return (
        parse_messages(messages, ["id"])
        .filter("readable")
        .groupBy(
            floor_time("ingest_time", seconds).alias("window_start"),
            keys.alias("names"),
        )
        .count()
        .withColumn("field_name", explode(array_distinct("names")))
        .groupBy("window_start", "field_name")
        .agg(F.sum("count").alias("messages"))
        .withColumn("status", status)
    )


def profile_numeric_fields(lines: DataFrame) -> DataFrame:
    """Count lines with a numeric, missing or malformed value per CSV file and numeric field.

    All seven fields are counted in one aggregation, and only the per-file results are unpivoted.
    """
    is_data_line = col("line_no") != HEADER_LINE
    field_aggs = []
    for name in NUMBER_FIELDS:
        is_missing = col("field_count") <= list(RECORD_FIELDS).index(name)
        is_invalid = is_data_line & col(name).isNull()
        field_aggs.append(
            struct(
                lit(name).alias("field_name"),
                count_if(is_data_line).alias("checked_lines"),
                count_if(is_data_line & ~is_invalid).alias("numeric_lines"),
                count_if(is_invalid & is_missing).alias("absent_lines"),
                count_if(is_invalid & ~is_missing).alias("not_numeric_lines"),
                F.min(when(is_invalid, col("line_no"))).alias("first_bad_line"),
            )
        )
    file_stats = (
        parse_lines(lines).groupBy("file_id").agg(array(*field_aggs).alias("fields"))
    )
    return file_stats.select("file_id", inline("fields"))


def profile_ingest_delay(
    readings: DataFrame, seconds: int = 10 * MINUTE, late_seconds: int = 10
) -> DataFrame:
    """Summarize event-to-ingest delay per ``ingest_time`` window, with exact percentiles."""
    delay, count = col("value"), col("count")
    histogram = checkpointed(
        readings.groupBy(
            floor_time("ingest_time", seconds).alias("window_start"),
            micros_between("event_time", "ingest_time").alias("value"),
        ).count()
    )

    def count_readings_if(condition):
        return F.sum(when(condition, count).otherwise(0))

    def get_delay_percentile(percent):
        return F.max(when(col("percent") == percent, delay)) / MICROS_PER_SECOND

    totals = histogram.groupBy("window_start").agg(
        F.sum(count).alias("readings"),
        count_readings_if(delay.isNull()).alias("without_time"),
        count_readings_if(delay < 0).alias("ahead"),
        count_readings_if(delay > late_seconds * MICROS_PER_SECOND).alias("late"),
        (F.max(delay) / MICROS_PER_SECOND).alias("max_delay"),
    )
    percentiles = (
        exact_percentiles(
            histogram.filter(delay.isNotNull()), ["window_start"], [50, 99]
        )
        .groupBy("window_start")
        .agg(
            get_delay_percentile(50).alias("median_delay"),
            get_delay_percentile(99).alias("p99_delay"),
        )
    )
    profile = totals.join(percentiles, "window_start", "left")
    return profile.withColumn("window_end", add_seconds("window_start", seconds))


def evaluate_grace_periods(
    readings: DataFrame,
    grace_periods: Sequence[int] = (0, 2, 5, 10, 30, MINUTE, 5 * MINUTE, HOUR),
    seconds: int = 10,
) -> DataFrame:
    """Measure how much late data event-time windows would drop for each of ``grace_periods``.

    ``late_readings`` counts readings that reach the broker ``grace_seconds`` or more after their
    window ends, and ``spoiled_windows`` counts per-vehicle windows with any late reading. All
    grace periods are evaluated in a single pass.
    """
    window_start = floor_time("event_time", seconds)
    lateness = micros_between(add_seconds(window_start, seconds), "ingest_time")
    late_counts = [
        count_if(lateness >= grace * MICROS_PER_SECOND) for grace in grace_periods
    ]
    window_counts = (
        readings.filter(has_vehicle_and_time() & has_speed())
        .groupBy("vehicle_id", window_start)
        .agg(F.count("*").alias("readings"), array(*late_counts).alias("late"))
    )
    grace_aggs = []
    for index, grace in enumerate(grace_periods):
        late_count = col("late")[index]
        grace_aggs.append(
            struct(
                lit(grace).alias("grace_seconds"),
                F.sum("readings").alias("readings"),
                F.sum(late_count).alias("late_readings"),
                F.count("*").alias("windows"),
                count_if(late_count > 0).alias("spoiled_windows"),
            )
        )
    totals = window_counts.agg(array(*grace_aggs).alias("graces")).select(
        inline("graces")
    )
    return totals.filter(col("windows") > 0)
