"""Per-vehicle speed statistics by event time, maintained by incremental hourly loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    collect_list,
    flatten,
    size,
)

from kerbflow.functions.speeds import SPEED_SUMMARY_SCHEMA, merge_summary_aggs
from kerbflow.functions.times import HOUR, TEN_SECONDS, floor_time
from kerbflow.operators.filters import has_speed, has_vehicle_and_time
from kerbflow.operators.speeds import speed_statistics, with_end_and_mean
from kerbflow.sinks.tables import AppendTable, KeyedTable

_KEY_COLUMNS = ["vehicle_id", "window_start"]
_STATISTICS_SCHEMA = f"vehicle_id string, window_start timestamp, {SPEED_SUMMARY_SCHEMA}, hours array<timestamp>"
_LOADED_SCHEMA = (
    "reading_id bigint, ingest_time timestamp, "
    "vehicle_id string, event_time timestamp, speed_kmh double"
)


class HourlyStatistics:
    """Incremental speed statistics, where each load covers one hour of ``ingest_time``.

    A load reads only its own hour and the existing windows it updates, regardless of their age.
    The ``loaded`` table tracks which readings have been aggregated into ``statistics``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._loaded = AppendTable(
            spark, f"{folder}/loaded", _LOADED_SCHEMA, "ingest_time"
        )
        self._table = KeyedTable(
            spark,
            f"{folder}/statistics",
            _STATISTICS_SCHEMA,
            _KEY_COLUMNS,
            "window_start",
        )

    def read(self) -> DataFrame:
        audit_columns = {
            "loads": size("hours").cast("bigint"),
            "last_load": array_max("hours"),
        }
        return (
            with_end_and_mean(self._table.read(), TEN_SECONDS)
            .withColumns(audit_columns)
            .drop("hours")
        )

    def catch_up(self, readings: DataFrame) -> None:
        """Merge unprocessed ``readings``. Hours may be out of order, partial or redelivered.

        A duplicated row is counted as many times as its maximum count in any single batch.
        """
        self._count_loaded()
        valid_readings = readings.filter(has_vehicle_and_time() & has_speed())
        new_readings = valid_readings.select(*self._loaded.schema.names)
        if self._loaded.batches():
            new_readings = new_readings.exceptAll(
                self._loaded.lookup(new_readings, ["reading_id"])
            )
        self._loaded.write(new_readings)
        self._count_loaded()

    def _count_loaded(self) -> None:
        """Merge the latest loaded batch if it is still pending, for example after a crash."""
        last_batch = self._loaded.last_batch()
        if last_batch == self._table.last_batch():
            return
        readings = self._loaded.read_batches(last_batch).withColumn(
            "load", floor_time("ingest_time", HOUR)
        )
        partial_stats = speed_statistics(
            readings, ["vehicle_id", "load"], TEN_SECONDS, "event_time"
        )
        self._table.merge(
            _merge_statistics(partial_stats.withColumn("hours", array("load"))),
            last_batch,
            _merge_statistics,
        )


def _merge_statistics(parts: DataFrame) -> DataFrame:
    hours = array_distinct(flatten(collect_list("hours"))).alias("hours")
    return parts.groupBy(*_KEY_COLUMNS).agg(*merge_summary_aggs(), hours)
