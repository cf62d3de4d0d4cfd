"""Graph queries on the road network inferred from vehicle readings."""

from pyspark.sql import DataFrame, SparkSession

from kerbflow.graphs.flow_rank import count_transitions, rank_locations
from kerbflow.graphs.regions import find_dense_locations, with_regions
from kerbflow.graphs.travel_times import build_travel_edges, compute_shortest_times
from kerbflow.plans import columns
from kerbflow.plans.city import HUB_LOCATION
from kerbflow.sources.tables import read_readings


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent dense locations into regions, so a busy district counts as one hotspot."""
    return with_regions(find_dense_locations(read_readings(spark, data_dir))).select(
        *columns.LOCATION_COUNT,
        *("region_latitude", "region_longitude", "region_cells", "region_freq"),
    )


def travel_time_from_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest travel time from the hub to every reachable location."""
    return compute_shortest_times(
        build_travel_edges(read_readings(spark, data_dir)), *HUB_LOCATION
    )


def location_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank locations by inbound traffic flow rather than dwell time."""
    return rank_locations(count_transitions(read_readings(spark, data_dir)))
