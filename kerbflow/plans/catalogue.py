"""Registry of all named queries, keyed by function name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kerbflow.plans import (
    areas,
    ingest,
    late_data,
    learning,
    locations,
    monitors,
    network,
    quality,
    speeds,
    tracks,
    traffic,
)

_FEED_MODULES = (ingest, quality, monitors)
_ANALYSIS_MODULES = (
    speeds,
    locations,
    areas,
    late_data,
    tracks,
    traffic,
    network,
    learning,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (*_FEED_MODULES, *_ANALYSIS_MODULES)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}
