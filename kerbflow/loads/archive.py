"""Archive of one position and speed per vehicle and event time, corrected from CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, struct, when

from kerbflow.operators.ranking import top_n_per_group
from kerbflow.operators.tracks import track_points
from kerbflow.schema import LOCATION
from kerbflow.sinks.tables import KeyedTable
from kerbflow.sources.exports import with_valid_event_time, filter_valid_lines
from kerbflow.workspace import cached

_KEY_COLUMNS = ["vehicle_id", "event_time"]
_VALUE_COLUMNS = [*LOCATION, "speed_kmh"]
_ARCHIVE_SCHEMA = (
    "vehicle_id string, event_time timestamp, "
    "latitude double, longitude double, speed_kmh double, action string"
)


class Archive:
    """Archive table whose ``action`` column records how exports affected each row.

    The value is ``kept`` if the row has not appeared in any export, ``unchanged`` if an export
    confirmed its values, and ``inserted`` or ``updated`` if its values came from an export.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(
            spark, path, _ARCHIVE_SCHEMA, _KEY_COLUMNS, "event_time"
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def store_readings(self, readings: DataFrame) -> None:
        """Upsert ``readings``, keeping the highest ``reading_id`` per vehicle and event time.

        Rows that have appeared in an export are skipped, so corrections are never overwritten.
        """
        points = track_points(readings, _VALUE_COLUMNS).withColumn(
            "action", lit("kept")
        )
        if self._table.last_batch() is None:
            self._table.write(points)
            return
        with cached(points):
            exported = self._table.lookup(points, _KEY_COLUMNS).filter(
                col("action") != "kept"
            )
            self._table.write(points.join(exported, _KEY_COLUMNS, "left_anti"))

    def merge_exports(self, lines: DataFrame) -> None:
        """Upsert valid lines, keeping the last line of the highest ``file_id`` for each key.

        Only changed rows are written, so merging the same files again writes no rows.
        """
        latest_first = [desc("file_id"), desc("line_no")]
        latest = top_n_per_group(
            with_valid_event_time(filter_valid_lines(lines)),
            _KEY_COLUMNS,
            latest_first,
            1,
        )
        with cached(latest.select(*_KEY_COLUMNS, *_VALUE_COLUMNS)) as exported:
            existing = self._table.lookup(exported, _KEY_COLUMNS).select(
                *_KEY_COLUMNS, struct(*_VALUE_COLUMNS).alias("stored"), "action"
            )
            action = (
                when(col("action").isNull(), "inserted")
                .when(col("stored") != struct(*_VALUE_COLUMNS), "updated")
                .when(col("action") == "kept", "unchanged")
            )
            classified = exported.join(existing, _KEY_COLUMNS, "left").withColumn(
                "action", action
            )
            self._table.write(classified.filter(col("action").isNotNull()))
