"""Top-N ranking. Each task keeps its local top N, so a skewed group is never shuffled in full."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based rank in ``place``.

    Spark plans the row number filter as a per-group limit before the shuffle.
    """
    _validate_top_n(n)
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def top_n_overall(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the global top ``n`` rows, with a 1-based rank in ``place``."""
    _validate_top_n(n)
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.withColumn("place", F.row_number().over(Window.orderBy(*order_by)))


def _validate_top_n(n: int) -> None:
    if n < 1:
        raise ValueError(f"a top list has at least one place, not {n}")
