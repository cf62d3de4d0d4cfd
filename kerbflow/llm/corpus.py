"""Helpers for the documents table: column selection, row keys, replication and sampling."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from kerbflow.llm.tables import materialize_lookup, materialize
from kerbflow.sources.tables import table_path

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Join key from a result to its input row, even when an id is null or shared by several texts.
ROW_KEY_COLUMNS = ("doc_id", "row_hash")

_CONTENT_COLUMNS = ("text", "lang", "source")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "labels"))


def select_texts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``doc_id``, ``row_hash``, ``text`` (empty if null) and ``extra_cols``."""
    df = _disambiguate_columns(docs, extra_cols)
    text = coalesce(col("text").cast("string"), lit(""))
    return df.select(*_row_key_exprs(df), text.alias("text"), *extra_cols)


def row_key() -> Column:
    """Combine ``ROW_KEY_COLUMNS`` into a struct for use as a null-safe join key."""
    return struct(*ROW_KEY_COLUMNS).alias("row_key")


def group_key(*columns: str) -> Column:
    """Hash ``columns`` into a grouping key, treating null as a distinct value."""
    return xxhash64(*columns, *map(isnull, columns))


def replicate_rows(docs: DataFrame, decisions: DataFrame, copies: Column) -> DataFrame:
    """Repeat each row of ``docs`` ``copies`` times, preserving all columns.

    ``decisions`` has one row per row of ``docs``, keyed by ``ROW_KEY_COLUMNS``. Only keys whose row
    count changes are joined. Rows with the same key split their total copies evenly.
    """
    copy_counts = decisions.groupBy(row_key()).agg(
        count("*").alias("alike"), F.sum(copies.cast("long")).alias("copies")
    )
    changes = materialize_lookup(copy_counts.filter("copies != alike"))
    df = _disambiguate_columns(docs)
    keyed = df.withColumn("row_key", struct(*_row_key_exprs(df)))
    keyed = keyed.join(changes, "row_key", "left").fillna(1, ["alike", "copies"])

    has_remainder = expr("copies % alike != 0")
    allocated = keyed.filter(~has_remainder).withColumn(
        "copies", expr("copies DIV alike")
    )
    if not changes.filter(has_remainder).isEmpty():
        row_number = F.row_number().over(
            Window.partitionBy("row_key").orderBy("row_key")
        )
        numbered = keyed.filter(has_remainder).withColumn("turn", row_number)
        uneven_allocations = numbered.withColumn(
            "copies", expr("(copies + alike - turn) DIV alike")
        )
        allocated = allocated.unionByName(uneven_allocations.drop("turn"))
    repeats = explode(array_repeat(lit(True), col("copies").cast("int")))
    return allocated.withColumn("copy", repeats).select(*df.columns).toDF(*docs.columns)


def sample_texts(
    docs: DataFrame, candidates: DataFrame, max_rows: int, max_bytes: int, seed: int
) -> pa.Table:
    """Sample the narrow ``candidates`` table and join the full ``text`` on ``doc_id``.

    The sample has at most ``max_rows`` rows and ``max_bytes`` of text. It is deterministic for a
    given ``seed``, regardless of how the inputs are partitioned.
    """
    sort_keys = [xxhash64("doc_id", lit(seed)), *candidates.columns]
    sampled = (
        candidates.dropna(subset="doc_id")
        .orderBy(*sort_keys)
        .limit(max_rows)
        .distinct()
    )
    df = select_texts(docs).join(broadcast(sampled), "doc_id")
    df = materialize(df.filter(octet_length("text") <= max_bytes))
    running_window = Window.orderBy(*sort_keys, "row_hash").rowsBetween(
        Window.unboundedPreceding, 0
    )
    df = df.orderBy(*sort_keys, "row_hash").limit(max_rows)
    df = df.withColumn("bytes_so_far", F.sum(octet_length("text")).over(running_window))
    within_budget = df.filter(col("bytes_so_far") <= max_bytes)
    return within_budget.select(*candidates.columns, "text").toArrow()


def _row_key_exprs(df: DataFrame) -> list[Column]:
    content_cols = [
        col(name).cast("string") for name in _CONTENT_COLUMNS if name in df.columns
    ]
    row_hash = xxhash64(*content_cols, *map(isnull, content_cols))
    return [col("doc_id").cast("long").alias("doc_id"), row_hash.alias("row_hash")]


def _disambiguate_columns(docs: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Rename columns by position, except for the first occurrence of each known name."""
    known_names = {"doc_id", *_CONTENT_COLUMNS, *extra_cols}
    names = docs.columns
    first_indices = {names.index(name) for name in known_names.intersection(names)}
    return docs.toDF(
        *(
            name if i in first_indices else f"_column_{i}"
            for i, name in enumerate(names)
        )
    )
