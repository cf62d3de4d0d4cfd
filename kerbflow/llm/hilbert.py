"""Hilbert curve sharding, which enables data skipping for filters on any of several columns."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    expr,
    floor,
    get,
    length,
    lit,
    sequence,
    struct,
    transform,
    when,
)

from kerbflow.llm.corpus import ROW_KEY_COLUMNS, row_key, select_texts
from kerbflow.llm.tables import materialize, with_running_sums

DIMENSIONS = ("source", "lang", "n_chars")

# Size of a row excluding its text.
ROW_OVERHEAD_BYTES = 8


def assign_shards(
    docs: DataFrame,
    shards: int,
    dimensions: Sequence[str] = DIMENSIONS,
    balance: Literal["rows", "bytes"] = "rows",
    bits: int = 8,
) -> DataFrame:
    """Sort ``docs`` by Hilbert index over ``dimensions`` and split them into ``shards`` ranges.

    Each dimension, of any orderable type, is quantised into ``2**bits`` cells by exact rank, so a
    range of values maps to a range of cells. Shards differ by at most one row or, when balanced by
    ``bytes``, are within one document of the mean size. A skewed cell can span several shards.

    Returns one row per input row, with ``size``, ``text_crc32``, ``metadata``, ``curve_index``,
    ``shard`` and a consecutive ``slot``. Null text counts as zero bytes, null metadata maps to the
    first cell, and ties are broken by ``doc_id``, nulls first. Duplicate rows get adjacent slots.
    If there are fewer rows than shards, some shards are empty.
    """
    if (
        shards < 1
        or balance not in ("rows", "bytes")
        or not 0 < bits * len(dimensions) < 63
    ):
        raise ValueError(
            "needs a shard, a balance of rows or bytes, and 1 to 62 bits in all"
        )
    utf8 = col("text").cast("binary")
    df = select_texts(docs, *(name for name in dimensions if name != "doc_id"))
    df = materialize(
        df.select(
            *ROW_KEY_COLUMNS,
            (length(utf8).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
            crc32(utf8).alias("text_crc32"),
            struct(*dimensions).alias("metadata"),
        )
    )
    totals = df.agg(count("*").alias("rows"), F.sum("size").alias("bytes")).first()
    values = [col("metadata")[name] for name in dimensions]
    cells = [
        _cell_index(value, _compute_cell_boundaries(df, value, totals.rows, bits))
        for value in values
    ]
    assignment = with_running_sums(
        materialize(df.withColumn("curve_index", hilbert_index(cells, bits))),
        ["curve_index", *ROW_KEY_COLUMNS],
        {"rows_before": lit(1), "bytes_before": col("size")},
    )
    shard_expr = (
        f"CAST({balance}_before AS DECIMAL(20)) * {shards} DIV {totals[balance] or 1}"
    )
    assignment = materialize(
        assignment.withColumn("shard", expr(shard_expr).cast("int"))
    )
    shard_offsets = assignment.groupBy("shard").agg(
        F.min("rows_before").alias("first_row")
    )
    slot = (col("rows_before") - col("first_row")).alias("slot")
    assignment = assignment.join(broadcast(shard_offsets), "shard")
    return assignment.select(*df.columns, "curve_index", "shard", slot)


def write_shards(docs: DataFrame, assignment: DataFrame, output_dir: str) -> None:
    """Write ids, texts and metadata as Parquet, partitioned by shard and sorted by slot.

    ``output_dir`` must not exist. Parquet min/max statistics let readers skip files and row groups.
    """
    texts = select_texts(docs).select(row_key(), "text").dropDuplicates(["row_key"])
    df = assignment.withColumn("row_key", row_key()).join(texts, "row_key")
    df = df.select("doc_id", "text", "metadata", "shard", "slot")
    shards = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    shards.write.partitionBy("shard").parquet(output_dir)


def hilbert_index(cells: Sequence[Column], bits: int) -> Column:
    """Compute a cell's Hilbert index, following Skilling's "Programming the Hilbert curve"."""
    num_axes = len(cells)
    # Each step processes one bit of one axis, most significant bits first.
    steps = transform(
        sequence(lit(0), lit(bits * num_axes - 1)),
        lambda step: struct(
            (step % num_axes).alias("axis"),
            F.pow(2, bits - 1 - floor(step / num_axes)).cast("long").alias("bit"),
        ),
    )

    def is_bit_set(point, step):
        return point[step.axis].bitwiseAND(step.bit) != 0

    def rotate(point, step):
        """Invert the lower bits of the first axis, or swap them with those of the step's axis."""
        lower_mask = step.bit - 1
        swap_mask = point[0].bitwiseXOR(point[step.axis]).bitwiseAND(lower_mask)

        def rotate_coordinate(value, axis):
            inverted = when(axis == 0, value.bitwiseXOR(lower_mask))
            swapped = when(
                (axis == 0) | (axis == step.axis), value.bitwiseXOR(swap_mask)
            )
            return coalesce(
                when(is_bit_set(point, step), inverted).otherwise(swapped), value
            )

        return transform(point, rotate_coordinate)

    def decode_gray_code(point):
        def append_bit(index, step):
            return index * 2 + (index + is_bit_set(point, step).cast("long")) % 2

        return aggregate(steps, lit(0).cast("long"), append_bit)

    return aggregate(steps, array(*cells).cast("array<long>"), rotate, decode_gray_code)


def _compute_cell_boundaries(
    df: DataFrame, value: Column, total_rows: int, bits: int
) -> list:
    """Return the non-empty cells (at most ``2**bits``) in order, each with its minimum ``value``."""
    counts = df.groupBy(value.alias("value")).count()
    ranked = with_running_sums(counts, ["value"], {"below": col("count")})
    cell = expr(f"CAST(below AS DECIMAL(20)) * {2**bits} DIV {total_rows or 1}").alias(
        "cell"
    )
    boundaries = (
        ranked.filter("value IS NOT NULL")
        .groupBy(cell)
        .agg(F.min("value").alias("value"))
    )
    return sorted(boundaries.collect())


def _cell_index(value: Column, boundaries: list) -> Column:
    """Binary search for the last cell starting at or below ``value``; null maps to cell 0."""
    if not boundaries:
        return lit(0)
    lower_bounds = lit([boundary.value for boundary in boundaries])
    strides = lit([2**power for power in reversed(range(len(boundaries).bit_length()))])

    def advance(position, stride):
        can_advance = value >= get(lower_bounds, position + stride - 1)
        return when(can_advance, position + stride).otherwise(position)

    return lit([0, *(boundary.cell for boundary in boundaries)])[
        aggregate(strides, lit(0), advance)
    ]
