"""Helpers for materializing intermediate tables and computing distributed running sums."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, spark_partition_id, zeroifnull

from kerbflow.operators.joins import broadcast_if_small
from kerbflow.session import default_settings
from kerbflow.workspace import checkpointed

MATERIALIZE_CONF = {
    # Materialized tables are never recomputed, so their upstream shuffle files can be deleted.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # This rule short-circuits a join with an empty side but leaves the other side's tasks running,
    # and they then stall waiting for shuffle files that have been deleted.
    "spark.sql.adaptive.optimizer.excludedRules": (
        "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"
    ),
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Cap batch size: batches of long texts are held off-heap by both the JVM and Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder and clean up its upstream shuffle files."""
    with default_settings(df.sparkSession, MATERIALIZE_CONF):
        return checkpointed(df.select("*"))


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a narrow lookup table and mark it for broadcast if its row count is small."""
    lookup = materialize(df)
    return broadcast_if_small(lookup, lookup.count())


def with_running_sums(
    df: DataFrame,
    order_by: Sequence[str],
    sum_exprs: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add an exclusive running sum for each of ``sum_exprs``, ordered by ``order_by``.

    Sums reset for each group of the ``within`` columns, which must be non-null. Rows are
    range-partitioned, so a large group can span partitions, and each partition is offset by the
    group's total in the preceding ones. ``df`` is scanned twice.
    """
    repartitioned = df.repartitionByRange(*within, *order_by)
    materialized = materialize(
        repartitioned.withColumns({"_range": spark_partition_id(), **sum_exprs})
    )
    key_cols = [*within, "_range"]

    def with_preceding_frame(window):
        return window.rowsBetween(Window.unboundedPreceding, -1)

    preceding_partitions = with_preceding_frame(
        Window.partitionBy(*within).orderBy("_range")
    )
    partition_totals = materialized.groupBy(*key_cols).agg(
        *(F.sum(name).alias(name) for name in sum_exprs)
    )
    offset_exprs = {
        name: F.sum(name).over(preceding_partitions).alias(f"_carried_{name}")
        for name in sum_exprs
    }
    # At most one row per partition is broadcast: only its first group can start in an earlier one.
    offsets = broadcast(
        partition_totals.select(*key_cols, *offset_exprs.values()).dropna()
    )

    preceding_rows = with_preceding_frame(
        Window.partitionBy(*key_cols).orderBy(*order_by)
    )
    running_sums = {
        name: zeroifnull(F.sum(name).over(preceding_rows))
        + zeroifnull(f"_carried_{name}")
        for name in sum_exprs
    }
    return (
        materialized.join(offsets, key_cols, "left")
        .withColumns(running_sums)
        .select(*df.columns, *sum_exprs)
    )


def with_ranks(
    df: DataFrame, order_by: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add ``rank``, a zero-based row number ordered by ``order_by``; ties get consecutive ranks."""
    return with_running_sums(df, order_by, {"rank": lit(1)}, within)
