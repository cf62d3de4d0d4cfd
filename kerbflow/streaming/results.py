"""Windowed result definitions for the streaming monitors, and their shared aggregation.

Every result is derived from per-group speed summaries; results differ in their grouping keys and
in how updated groups are written. Each record is therefore read and parsed once, exploded to one
row per result and window, and fed to a single aggregation with one table of running totals.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.types import StructType

from kerbflow.box import Box
from kerbflow.functions.grid import (
    COARSE_DECIMALS,
    FINE_DECIMALS,
    coarse_location,
    fine_location,
)
from kerbflow.functions.speeds import (
    SPEED_SUMMARY_SCHEMA,
    mean_speed,
    merge_summary_aggs,
    speed_summary_aggs,
)
from kerbflow.functions.times import (
    MINUTE,
    TEN_SECONDS,
    THIRTY_SECONDS,
    Windows,
    add_seconds,
    floor_time,
)
from kerbflow.operators.locations import (
    get_busiest_location_windows,
    collect_top_locations,
)
from kerbflow.schema import LOCATION, WINDOW
from kerbflow.sinks.plain import PlainTable
from kerbflow.sinks.tables import AppendTable, KeyedTable, SnapshotTable

# Internal columns needed to merge rows; not exposed to users or external databases.
MERGE_COLUMNS = ("sum_speed", "leaders")

# Grouping columns available in addition to the window. Those a result does not use are null.
_GROUP_TYPES = {"vehicle_id": "string", "latitude": "double", "longitude": "double"}

GROUP_KEY = ("result", "window_end", *_GROUP_TYPES)

# ``newest`` is the group's latest record timestamp; ``added`` counts the records in its last update.
GROUP_COLUMNS = (
    "result string, window_end timestamp, vehicle_id string, latitude double, longitude double, "
    f"{SPEED_SUMMARY_SCHEMA}, newest timestamp, added bigint"
)

# Serving tables are partitioned by ``period``, the start in epoch seconds of an interval this long.
SERVED_PERIOD_SECONDS = 10 * MINUTE

_LEADER_SCHEMA = "place int, latitude double, longitude double, freq bigint"


@dataclass(frozen=True)
class Result(ABC):
    """Base class for a windowed result table, optionally limited to records inside ``box``."""

    name: str
    windows: Windows
    box: Box | None = None

    @property
    @abstractmethod
    def schema(self) -> str:
        """The result table's schema as a DDL string."""

    @abstractmethod
    def group(self) -> dict[str, Column]:
        """Return the grouping expressions used within a window, keyed by column name."""

    @abstractmethod
    def values(self, groups: DataFrame) -> DataFrame:
        """Compute result rows from ``groups`` alone. The output may include extra columns."""

    @abstractmethod
    def open_table(self, spark: SparkSession, path: str) -> AppendTable:
        """Open the sink table that the stream maintains."""

    @abstractmethod
    def store(
        self, table: AppendTable, updated_groups: DataFrame, batch_id: int
    ) -> None:
        """Update ``table`` with the new totals of the groups changed by a batch."""

    def rows(self, groups: DataFrame) -> DataFrame:
        return self.values(groups).select(*StructType.fromDDL(self.schema).names)

    def share_of(self, groups: DataFrame) -> DataFrame:
        """Filter the shared aggregation to this result's groups and add ``window_start``."""
        window_start = add_seconds("window_end", -self.windows.seconds)
        return groups.filter(col("result") == self.name).withColumn(
            "window_start", window_start
        )

    def serve(
        self, table: AppendTable, batch_id: int, serving_table: PlainTable
    ) -> None:
        """Overwrite the partitions of ``serving_table`` affected by a batch of ``table``."""
        period = floor_time("window_start", SERVED_PERIOD_SECONDS)
        periods = table.read_batches(batch_id).select(
            unix_seconds(period).alias("first")
        )
        seconds = explode(sequence("first", col("first") + SERVED_PERIOD_SECONDS - 1))
        window_starts = periods.distinct().select(seconds.alias("second"))
        window_starts = window_starts.select(
            timestamp_seconds("second").alias("window_start")
        )
        current = table.lookup(window_starts, ["window_start"]).drop(*MERGE_COLUMNS)
        serving_table.replace_partitions(
            current.withColumn("period", unix_seconds(period)), "period"
        )


@dataclass(frozen=True)
class SpeedStatistics(Result):
    """Min, max, mean and count of speeds per window, or per vehicle and window."""

    name: str = "statistics"
    windows: Windows = TEN_SECONDS
    per_vehicle: bool = False

    @property
    def schema(self) -> str:
        vehicle_field = "vehicle_id string, " if self.per_vehicle else ""
        return f"{vehicle_field}{WINDOW}, mean_speed double, {SPEED_SUMMARY_SCHEMA}"

    def group(self) -> dict[str, Column]:
        return {"vehicle_id": col("vehicle_id")} if self.per_vehicle else {}

    def values(self, groups: DataFrame) -> DataFrame:
        return groups.withColumn("mean_speed", mean_speed())

    def open_table(self, spark: SparkSession, path: str) -> KeyedTable:
        return KeyedTable(
            spark, path, self.schema, [*self.group(), "window_start"], "window_start"
        )

    def store(
        self, table: KeyedTable, updated_groups: DataFrame, batch_id: int
    ) -> None:
        table.write(self.rows(updated_groups), batch_id)


@dataclass(frozen=True)
class BusiestLocations(Result):
    """The top N (window, fine location) pairs by record count over the stream so far.

    Counts never decrease, so the new top N is a subset of the previous top N and the updated
    groups. This avoids ranking the full state on every batch, as complete output mode would.
    """

    name: str = "top_locations"
    windows: Windows = TEN_SECONDS
    places: int = 5
    decimals: int = FINE_DECIMALS

    @property
    def schema(self) -> str:
        return f"{WINDOW}, {_LEADER_SCHEMA}"

    def group(self) -> dict[str, Column]:
        return fine_location(self.decimals)

    def values(self, groups: DataFrame) -> DataFrame:
        return get_busiest_location_windows(_as_frequencies(groups), self.places)

    def open_table(self, spark: SparkSession, path: str) -> SnapshotTable:
        return SnapshotTable(spark, path, self.schema)

    def store(
        self, table: SnapshotTable, updated_groups: DataFrame, batch_id: int
    ) -> None:
        table.merge(self.rows(updated_groups), batch_id, self._ranked_again)

    def serve(
        self, table: SnapshotTable, batch_id: int, serving_table: PlainTable
    ) -> None:
        serving_table.replace(table.read())

    def _ranked_again(self, candidates: DataFrame) -> DataFrame:
        grouped = candidates.groupBy("window_start", "window_end", *LOCATION)
        return get_busiest_location_windows(grouped.agg(_latest_count()), self.places)


@dataclass(frozen=True)
class VehicleTopLocations(Result):
    """Each vehicle's most frequent coarse locations per window, as an array and as a string.

    As in ``BusiestLocations``, the new top N is computed from the stored one and the updated groups.
    ``records`` counts all of the vehicle's records in the window, including those outside the top N.
    """

    name: str = "top_locations"
    windows: Windows = THIRTY_SECONDS
    places: int = 3
    decimals: int = COARSE_DECIMALS

    @property
    def schema(self) -> str:
        ranking_fields = (
            f"latitude_longitude_count string, leaders array<struct<{_LEADER_SCHEMA}>>"
        )
        return f"vehicle_id string, {WINDOW}, {ranking_fields}, records bigint"

    def group(self) -> dict[str, Column]:
        return {"vehicle_id": col("vehicle_id"), **coarse_location(self.decimals)}

    def values(self, groups: DataFrame) -> DataFrame:
        return self._listed(_as_frequencies(groups))

    def open_table(self, spark: SparkSession, path: str) -> KeyedTable:
        return KeyedTable(
            spark, path, self.schema, ["vehicle_id", "window_start"], "window_start"
        )

    def store(
        self, table: KeyedTable, updated_groups: DataFrame, batch_id: int
    ) -> None:
        table.merge(self.rows(updated_groups), batch_id, self._listed_again)

    def _listed(self, counts: DataFrame) -> DataFrame:
        keys = ["vehicle_id", "window_start", "window_end"]
        with_totals = counts.withColumn(
            "records", F.sum("added").over(Window.partitionBy(*keys))
        )
        return collect_top_locations(with_totals, [*keys, "records"], self.places)

    def _listed_again(self, rankings: DataFrame) -> DataFrame:
        candidates = rankings.select("*", inline("leaders"))
        record_count = F.sum(when(col("place") == 1, col("records"))).alias("added")
        grouped = candidates.groupBy(
            "vehicle_id", "window_start", "window_end", *LOCATION
        )
        return self._listed(grouped.agg(_latest_count(), record_count))


def explode_to_groups(
    records: DataFrame, results: Sequence[Result], time_col: str
) -> DataFrame:
    """Emit one row per record, result and matching group, with the source row as ``record``."""
    group_keys = []
    for result in results:
        group_exprs = result.group()
        group_cols = [
            group_exprs.get(name, lit(None).cast(data_type)).alias(name)
            for name, data_type in _GROUP_TYPES.items()
        ]
        box_filter = lit(True) if result.box is None else result.box.holds()
        for window_start in result.windows.starts(time_col):
            window_end = result.windows.end(window_start).alias("window_end")
            group_key = struct(
                lit(result.name).alias("result"), window_end, *group_cols
            )
            group_keys.append(when(box_filter, group_key))
    record_cols = "speed_kmh", col(time_col).alias("time"), struct("*").alias("record")
    return records.select(*record_cols, inline(array(*group_keys))).filter(
        "window_end IS NOT NULL"
    )


def summarize_groups(exploded: DataFrame) -> DataFrame:
    """Summarize speeds per ``explode_to_groups`` group; results select theirs with ``share_of``."""
    update_aggs = F.max("time").alias("newest"), count("*").alias("added")
    return exploded.groupBy(*GROUP_KEY).agg(*speed_summary_aggs(), *update_aggs)


def merge_groups(parts: DataFrame) -> DataFrame:
    """Merge ``stored`` and new partial summaries into per-group totals."""
    added = F.sum(when(~col("stored"), col("added"))).alias("added")
    return parts.groupBy(*GROUP_KEY).agg(
        *merge_summary_aggs(), F.max("newest").alias("newest"), added
    )


def _as_frequencies(groups: DataFrame) -> DataFrame:
    return groups.withColumnRenamed("count_speed", "freq")


def _latest_count() -> Column:
    """Return a group's latest count, which is the maximum because counts never decrease."""
    return F.max("freq").alias("freq")
