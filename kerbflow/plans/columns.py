"""Output columns shared by multiple queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

WINDOW = ("window_start", "window_end")
AREA_SPEEDS = ("mean_speed", "min_speed", "max_speed", "count_speed")
VEHICLE_SPEEDS = ("min_speed", "max_speed", "mean_speed", "count_speed")
LOCATION_COUNT = ("latitude", "longitude", "freq")

AREA_STATISTICS = (*WINDOW, *AREA_SPEEDS)
VEHICLE_STATISTICS = ("vehicle_id", *WINDOW, *VEHICLE_SPEEDS)
TOP_LOCATIONS = ("place", *WINDOW, *LOCATION_COUNT)
VEHICLE_TOP_LOCATIONS = ("vehicle_id", *WINDOW, "latitude_longitude_count")


def union_with_label(label_col: str, **tables: DataFrame) -> DataFrame:
    """Union two tables by column name, recording each row's source table in ``label_col``."""
    first, second = (
        df.select(lit(name).alias(label_col), "*") for name, df in tables.items()
    )
    return first.unionByName(second, allowMissingColumns=True)


def area_tables(read_table: Callable[[str], DataFrame]) -> DataFrame:
    statistics = read_table("statistics").withColumn("place", lit(0))
    combined = union_with_label(
        "result_table", statistics=statistics, top_locations=read_table("top_locations")
    )
    return combined.select(
        "result_table", *WINDOW, "place", *AREA_SPEEDS, *LOCATION_COUNT
    )


def vehicle_tables(read_table: Callable[[str], DataFrame]) -> DataFrame:
    tables = {name: read_table(name) for name in ("statistics", "top_locations")}
    combined = union_with_label("result_table", **tables)
    return combined.select(
        "result_table", *VEHICLE_STATISTICS, "latitude_longitude_count"
    )
