"""Area and vehicle monitor queries: live streaming, restart, backfill and processing-time modes."""

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, lit
from pyspark.sql.types import StructType

from kerbflow.functions.speeds import mean_speed, merge_summary_aggs
from kerbflow.loads.backfill import backfill_area_monitor, backfill_vehicle_monitor
from kerbflow.plans import columns
from kerbflow.plans import sql_terms as sql
from kerbflow.plans.city import HUB, HUB_BOUNDS
from kerbflow.sinks.listeners import Listener
from kerbflow.sources.messages import complete_records
from kerbflow.sources.tables import read_export_lines, stream_export_lines
from kerbflow.sources.topics import FolderTopic, stored_topic
from kerbflow.streaming.deployment import start_deployment
from kerbflow.streaming.jobs import start_jobs
from kerbflow.streaming.monitors import (
    MonitorOptions,
    area_records,
    start_area_monitor,
    start_results,
    start_vehicle_monitor,
)
from kerbflow.streaming.results import (
    BusiestLocations,
    Result,
    SpeedStatistics,
    VehicleTopLocations,
)
from kerbflow.workspace import SharedPath, new_folder

_AREA_RECORDS = (
    f"(FROM {sql.PARSED_MESSAGES} WHERE {sql.HAS_POSITION} AND {sql.WITHIN_CEILING})"
)
_VEHICLE_RECORDS = f"(FROM {sql.PARSED_MESSAGES} WHERE {sql.COMPLETE})"


def _area_statistics_sql(records: str, time_col: str = "ingest_time") -> str:
    return f"""
    SELECT {sql.window(10, time_col)}, {sql.speed_aggregates()} FROM {records} WHERE {sql.IN_HUB} GROUP BY ALL"""


def _top_locations_sql(records: str, time_col: str = "ingest_time") -> str:
    counts = f"""
    SELECT {sql.window(10, time_col)}, {sql.FINE_LOCATION}, count(*) AS freq
    FROM {records} GROUP BY ALL"""
    return sql.top_n_per_group(counts, "NULL", sql.FREQUENCY_ORDER, 5)


def _area_tables_sql(records: str, time_col: str = "ingest_time") -> str:
    return f"""
    SELECT 'statistics' AS result_table, 0 AS place, * FROM ({_area_statistics_sql(records, time_col)})
    UNION ALL BY NAME
    SELECT 'top_locations' AS result_table, * FROM ({_top_locations_sql(records, time_col)})"""


def _vehicle_statistics_sql(records: str, time_col: str = "ingest_time") -> str:
    return f"SELECT vehicle_id, {sql.window(10, time_col)}, {sql.speed_aggregates()} FROM {records} GROUP BY ALL"


def _vehicle_top_locations_sql(records: str, time_col: str = "ingest_time") -> str:
    counts = f"""
    SELECT vehicle_id, {sql.window(30, time_col)}, {sql.COARSE_LOCATION}, count(*) AS freq
    FROM {records} GROUP BY ALL"""
    return f"""
    SELECT vehicle_id, window_start, window_end,
           '[' || string_agg(concat('(', latitude, ' ', longitude, ',', freq, ')'), ', '
                             ORDER BY place) || ']' AS latitude_longitude_count
    FROM ({sql.top_n_per_group(counts, "vehicle_id, window_start", sql.FREQUENCY_ORDER, 3)}) GROUP BY ALL"""


def _vehicle_tables_sql(records: str, time_col: str = "ingest_time") -> str:
    return f"""
    SELECT 'statistics' AS result_table, * FROM ({_vehicle_statistics_sql(records, time_col)})
    UNION ALL BY NAME
    SELECT 'top_locations' AS result_table, * FROM ({_vehicle_top_locations_sql(records, time_col)})"""


def area_monitor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the area monitor over the whole topic and return both output tables."""
    folder = new_folder(spark, "area-monitor")
    job = start_area_monitor(spark, stored_topic(data_dir), folder, HUB_BOUNDS)
    return columns.area_tables(job.wait().read)


AREA_MONITOR_TABLES_SQL = _area_tables_sql(_AREA_RECORDS)


def area_speed_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the hub's speed statistics per 10-second window from the topic."""
    result_df = _run_single_result(
        spark, data_dir, area_records, SpeedStatistics(box=HUB)
    )
    return result_df.select(*columns.AREA_STATISTICS)


AREA_STATISTICS_SQL = _area_statistics_sql(_AREA_RECORDS)


def top_locations_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the topic's running top five (10-second window, location) pairs by frequency."""
    result_df = _run_single_result(spark, data_dir, area_records, BusiestLocations())
    return result_df.select(*columns.TOP_LOCATIONS)


TOP_LOCATIONS_SQL = _top_locations_sql(_AREA_RECORDS)


def vehicle_monitor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the vehicle monitor over the whole topic and return both output tables."""
    job = start_vehicle_monitor(
        spark, stored_topic(data_dir), new_folder(spark, "vehicle-monitor")
    )
    return columns.vehicle_tables(job.wait().read)


VEHICLE_MONITOR_TABLES_SQL = _vehicle_tables_sql(_VEHICLE_RECORDS)


def vehicle_speed_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each vehicle's speed statistics per 10-second window from the topic."""
    result_df = _run_single_result(
        spark, data_dir, complete_records, SpeedStatistics(per_vehicle=True)
    )
    return result_df.select(*columns.VEHICLE_STATISTICS)


VEHICLE_STATISTICS_SQL = _vehicle_statistics_sql(_VEHICLE_RECORDS)


def vehicle_speed_stats_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each vehicle's 10-second statistics once, when the window closes or the input ends."""
    options = MonitorOptions(lateness_seconds=60, closed_windows_only=True, final=True)
    result = SpeedStatistics(per_vehicle=True)
    result_df = _run_single_result(spark, data_dir, complete_records, result, options)
    return result_df.select(*columns.VEHICLE_STATISTICS)


def vehicle_top_locations_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each vehicle's three most frequent locations per 30-second window as a string."""
    result_df = _run_single_result(
        spark, data_dir, complete_records, VehicleTopLocations()
    )
    return result_df.select(*columns.VEHICLE_TOP_LOCATIONS)


VEHICLE_TOP_LOCATIONS_SQL = _vehicle_top_locations_sql(_VEHICLE_RECORDS)


def vehicle_speed_stats_wall_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write speed statistics in 10-second processing-time windows and return per-vehicle totals."""
    result = SpeedStatistics(per_vehicle=True)
    options = MonitorOptions(wall_clock=True)
    totals = (
        _run_single_result(spark, data_dir, complete_records, result, options)
        .groupBy("vehicle_id")
        .agg(*merge_summary_aggs(), count("*").alias("written_windows"))
        .withColumn("mean_speed", mean_speed())
    )
    return totals.select("vehicle_id", *columns.VEHICLE_SPEEDS, "written_windows")


# Omits the window count, which depends on when the job ran.
VEHICLE_TOTALS_SQL = (
    f"SELECT vehicle_id, {sql.speed_aggregates()} FROM {_VEHICLE_RECORDS} GROUP BY ALL"
)


def vehicle_top_locations_wall_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each vehicle's three most frequent locations in 30-second processing-time windows."""
    options = MonitorOptions(wall_clock=True)
    result_df = _run_single_result(
        spark, data_dir, complete_records, VehicleTopLocations(), options
    )
    return result_df.select(*columns.VEHICLE_TOP_LOCATIONS, "records")


def vehicle_monitor_fire_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each processing-time window once on close and aggregate all appended rows by vehicle."""
    folder = new_folder(spark, "vehicle-monitor")
    options = MonitorOptions(wall_clock=True, closed_windows_only=True)
    job = start_vehicle_monitor(
        spark, stored_topic(data_dir), folder, options=options
    ).wait()

    def aggregate_by_vehicle(name: str, *aggs: Column) -> DataFrame:
        appended = _read_plain_parquet(spark, folder, name, job.read(name).schema)
        windows = appended.groupBy("vehicle_id", "window_start")
        windows = windows.agg(*aggs, count("*").alias("writes"))
        write_count_aggs = F.max("writes").alias(f"most_{name}"), F.sum("writes").alias(
            name
        )
        return windows.groupBy("vehicle_id").agg(*aggs, *write_count_aggs)

    speeds = aggregate_by_vehicle("statistics", *merge_summary_aggs()).withColumn(
        "mean_speed", mean_speed()
    )
    locations = aggregate_by_vehicle("top_locations", F.sum("records").alias("records"))
    return speeds.join(locations, "vehicle_id", "full").select(
        "vehicle_id",
        *columns.VEHICLE_SPEEDS,
        col("records").alias("located_records"),
        greatest("most_statistics", "most_top_locations").alias("most_writes"),
        col("statistics").alias("speed_windows"),
        col("top_locations").alias("location_windows"),
    )


def monitor_tables_serving(
    spark: SparkSession, data_dir: str, stores: Mapping[str, Listener] | None = None
) -> DataFrame:
    """Publish both monitors' tables as plain Parquet and count their rows and records per window.

    ``stores`` may map ``area`` and ``vehicle`` to an external sink, such as a ``CassandraBatchWriter``.
    """
    folder = new_folder(spark, "served-monitors")
    topic = stored_topic(data_dir)

    def make_launcher(name: str, start_monitor: Callable, *bounds) -> Callable:
        listeners = [stores[name]] if stores and name in stores else []
        options = MonitorOptions(
            serve_to=f"{folder}/served/{name}", listeners=listeners
        )
        return partial(
            start_monitor, spark, topic, f"{folder}/{name}", *bounds, options=options
        )

    def count_served_rows(table: str, records: str) -> DataFrame:
        schema = "window_start timestamp, count_speed bigint, freq bigint"
        served_df = _read_plain_parquet(
            spark, f"{folder}/served/{table}", "current", schema
        )
        table_label = lit(table.replace("/", "_")).alias("result_table")
        count_aggs = count("*").alias("stored_rows"), F.sum(expr(records)).alias(
            "records"
        )
        return served_df.groupBy(table_label, "window_start").agg(*count_aggs)

    area_launcher = make_launcher("area", start_area_monitor, HUB_BOUNDS)
    start_jobs(area_launcher, make_launcher("vehicle", start_vehicle_monitor)).wait()
    record_count_exprs = {
        "area/statistics": "count_speed",
        "area/top_locations": "freq",
        "vehicle/statistics": "count_speed",
        "vehicle/top_locations": "bigint(NULL)",
    }
    return reduce(
        DataFrame.union,
        map(count_served_rows, record_count_exprs, record_count_exprs.values()),
    )


SERVED_ROWS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS result_table, window_start, count(*) AS stored_rows,
               sum({count_expr})::BIGINT AS records FROM ({query}) GROUP BY ALL"""
    for name, count_expr, query in [
        ("area_statistics", "count_speed", AREA_STATISTICS_SQL),
        ("area_top_locations", "freq", TOP_LOCATIONS_SQL),
        ("vehicle_statistics", "count_speed", VEHICLE_STATISTICS_SQL),
        ("vehicle_top_locations", "NULL::BIGINT", VEHICLE_TOP_LOCATIONS_SQL),
    ]
)


def feed_to_area_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the area monitor's tables from the CSV exports using event time."""
    folder = new_folder(spark, "area-backfill")
    tables = backfill_area_monitor(read_export_lines(spark, data_dir), HUB, folder)
    return columns.area_tables(tables.get)


BACKFILLED_AREA_TABLES_SQL = _area_tables_sql(
    f"(FROM {sql.DATED_EXPORTS} WHERE {sql.WITHIN_CEILING})", "event_time"
)


def feed_to_vehicle_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the vehicle monitor's tables from the CSV exports using event time."""
    folder = new_folder(spark, "vehicle-backfill")
    tables = backfill_vehicle_monitor(read_export_lines(spark, data_dir), folder)
    return columns.vehicle_tables(tables.get)


BACKFILLED_VEHICLE_TABLES_SQL = _vehicle_tables_sql(sql.DATED_EXPORTS, "event_time")


def live_feed_with_both_monitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feed and both monitors concurrently as exports arrive and return the four tables.

    Windows are based on message publish time, so they differ between runs.
    """
    folder = new_folder(spark, "deployment")
    topic = FolderTopic(f"{folder}/topic")
    with start_deployment(
        stream_export_lines(spark, data_dir), topic, folder, HUB_BOUNDS
    ) as job:
        job.catch_up()
    area_df = columns.area_tables(lambda name: job.read(f"area_{name}"))
    vehicle_df = columns.vehicle_tables(lambda name: job.read(f"vehicle_{name}"))
    return columns.union_with_label("monitor", area=area_df, vehicle=vehicle_df)


def _run_single_result(
    spark: SparkSession,
    data_dir: str,
    records: Callable[[DataFrame], DataFrame],
    result: Result,
    options: MonitorOptions = MonitorOptions(),
) -> DataFrame:
    """Stream the whole topic into a single result table and return it."""
    folder = new_folder(spark, result.name)
    messages = stored_topic(data_dir).subscribe(spark, folder)
    return (
        start_results(records(messages), [result], folder, options)
        .wait()
        .read(result.name)
    )


def _read_plain_parquet(
    spark: SparkSession, folder: str, name: str, layout: StructType | str
) -> DataFrame:
    """Read a subfolder as plain Parquet, returning an empty DataFrame if it does not exist."""
    paths = [f"{folder}/{name}"] if SharedPath(spark, folder).has(name) else []
    return spark.read.schema(layout).parquet(*paths)
