"""Speed summary aggregates: min, max, sum and count, from which the mean is derived.

Partial summaries are mergeable, so they can be stored and combined across windows, batches and
loads without rescanning the readings.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import count, try_divide

SPEED_SUMMARY_SCHEMA = (
    "min_speed double, max_speed double, sum_speed double, count_speed bigint"
)


def speed_summary_aggs(speed: Column | str = "speed_kmh") -> list[Column]:
    """Return aggregates that summarise the non-null values of ``speed``."""
    return [
        F.min(speed).alias("min_speed"),
        F.max(speed).alias("max_speed"),
        F.sum(speed).alias("sum_speed"),
        count(speed).alias("count_speed"),
    ]


def merge_summary_aggs(window: WindowSpec | None = None) -> list[Column]:
    """Return aggregates that merge partial summaries per group, or over ``window`` if given."""
    agg_funcs = {
        "min_speed": F.min,
        "max_speed": F.max,
        "sum_speed": F.sum,
        "count_speed": F.sum,
    }
    aggs = {name: agg_func(name) for name, agg_func in agg_funcs.items()}
    return [
        (agg.over(window) if window else agg).alias(name) for name, agg in aggs.items()
    ]


def mean_speed() -> Column:
    """Return the mean speed of a summary, or null if it has no speeds."""
    return try_divide("sum_speed", "count_speed")
