"""Exact percentiles of groups that are too large to sort or hold in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, explode, greatest, lit, shiftright

# A bigint is split into three radix digits: the top 24 bits, then two digits of 20 bits each.
DIGIT_BITS = 20


def exact_percentiles(
    histogram: DataFrame, group_cols: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return the nearest-rank percentile ``value`` for each group and ``percent``.

    ``histogram`` holds the ``count`` of each bigint ``value`` per group and is scanned three
    times. This is a radix select: each pass counts rows per prefix and narrows the search to the
    bucket containing the target rank, so a task sorts at most one row per possible digit value.
    """
    window = Window.partitionBy(*group_cols, "percent")

    def count_by_prefix(shift: int) -> DataFrame:
        prefix = shiftright("value", shift).alias("prefix")
        return histogram.groupBy(*group_cols, prefix).agg(F.sum("count").alias("count"))

    def select_rank_bucket(candidates: DataFrame) -> DataFrame:
        preceding_count = F.sum("count").over(window.orderBy("prefix")) - col("count")
        return (
            candidates.withColumn("rank", col("rank") - preceding_count)
            .filter(col("rank").between(1, col("count")))
            .select(*group_cols, "percent", "rank", col("prefix").alias("value"))
        )

    rank = call_function(
        "div", F.sum("count").over(window) * col("percent") + 99, lit(100)
    )
    selected = select_rank_bucket(
        count_by_prefix(2 * DIGIT_BITS)
        .withColumn("percent", explode(lit(list(percentiles))))
        .withColumn("rank", greatest(rank, lit(1)))
    )
    for shift in (DIGIT_BITS, 0):
        sub_buckets = count_by_prefix(shift).withColumn(
            "value", shiftright("prefix", DIGIT_BITS)
        )
        selected = select_rank_bucket(
            sub_buckets.join(selected, [*group_cols, "value"])
        )
    return selected.drop("rank")
