"""Join helpers that choose a join strategy from actual row counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from kerbflow.workspace import checkpointed

# Only tables with a few fixed-width columns are broadcast, so this is about 100 MB at most.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to ``rows`` if ``row_count`` is within the broadcast threshold.

    Larger inputs use a sort-merge join, where adaptive query execution (AQE) handles skewed keys.
    """
    return broadcast(rows) if row_count <= MAX_BROADCAST_ROWS else rows.hint("merge")


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` with a derived lookup table of unknown size.

    The lookup is materialized and counted first. A small lookup is broadcast to avoid shuffling
    ``rows``. Otherwise, materializing it enables Spark's skew join optimization, which does not
    apply when an aggregation feeds the join directly.
    """
    materialized = checkpointed(lookup)
    return rows.join(
        broadcast_if_small(materialized, materialized.count()), list(on), how
    )


def semi_join_null_safe(
    rows: DataFrame, other: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the ``rows`` whose join key exists in ``other``, using null-safe equality."""
    other_keys = other.select(*(col(name).alias(f"other_{name}") for name in key))
    join_conditions = [col(name).eqNullSafe(col(f"other_{name}")) for name in key]
    return rows.join(other_keys, join_conditions, "left_semi")
