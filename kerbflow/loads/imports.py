"""Incrementally import CSV files into a table of lines, ingesting each line exactly once."""

import re
import time
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    greatest,
    lit,
    max_by,
    octet_length,
    struct,
    timestamp_seconds,
    when,
    xxhash64,
    zeroifnull,
)

from kerbflow.operators.joins import join_lookup
from kerbflow.schema import EXPORT_LINES
from kerbflow.sinks.tables import AppendTable, KeyedTable
from kerbflow.sources.exports import HEADER_LINE, read_export_files

# Per-file state: listing metadata, a version incremented on replacement, line count and digest.
# ``waiting`` means the file has one more line, which was deferred to a later run.
_FILE_STATE_SCHEMA = """path string, modified timestamp, bytes bigint, version int, lines bigint, digest bigint,
    waiting boolean"""

# Possible byte lengths of what the reader strips: line terminators and an optional byte order mark.
_LINE_END_BYTES = (1, 2)
_BOM_BYTES = (0, 3)


def import_exports(
    spark: SparkSession, source_path: str, table_path: str, settle_seconds: int = 0
) -> None:
    """Append new lines from the CSV files at ``source_path`` to the Parquet table at ``table_path``.

    Only files whose size or modification time changed are read. If a file still starts with all
    previously imported lines, only its header and appended lines are added. Otherwise it is
    treated as replaced and imported in full under a new ``file_id``.

    An unterminated last line may be partially written, so it is deferred until it is terminated or
    the file has been unchanged for ``settle_seconds``. The last line of a file with mixed line
    endings is also deferred.
    """
    settle_cutoff = timestamp_seconds(lit(int(time.time()) - settle_seconds))
    recently_modified = (col("modified") > settle_cutoff) & lit(settle_seconds > 0)
    lines_table = AppendTable(
        spark, table_path, f"{EXPORT_LINES}, file struct<{_FILE_STATE_SCHEMA}>"
    )
    state_table = KeyedTable(spark, f"{table_path}_files", _FILE_STATE_SCHEMA, ["path"])

    def sync_file_state() -> None:
        """Update the state table. Lines carry their file's state, so this works after a crash."""
        if (last_batch := lines_table.last_batch()) != state_table.last_batch():
            headers = lines_table.read_batches(last_batch).filter(
                col("line_no") == HEADER_LINE
            )
            state_table.write(headers.select("file.*"), last_batch)

    sync_file_state()
    listing = spark.read.format("binaryFile").load(source_path).filter("length > 0")
    listing = listing.selectExpr(
        "_metadata.file_path AS path", "modificationTime AS modified", "length AS bytes"
    )
    up_to_date = state_table.read().filter(
        recently_modified | ~col("waiting").eqNullSafe(True)
    )
    # Safe to collect: one row per file, which the driver just held for Spark's own file listing.
    changed_files = listing.join(up_to_date, listing.columns, "left_anti").toArrow()
    if len(changed_files):
        escaped_paths = [
            re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", unquote(p))
            for p in changed_files[0].to_pylist()
        ]
        previous_states = state_table.read().drop("modified", "bytes")
        file_states = spark.createDataFrame(changed_files).join(
            previous_states, "path", "left"
        )
        lines_table.write(
            _find_new_lines(
                read_export_files(spark, *escaped_paths), file_states, recently_modified
            )
        )
        sync_file_state()


def _find_new_lines(
    lines: DataFrame, file_states: DataFrame, recently_modified: Column
) -> DataFrame:
    file_states = file_states.withColumn("file_id", xxhash64("path"))
    already_imported = col("line_no") <= col("lines")
    file_stats = join_lookup(
        lines, file_states.select("file_id", "lines"), ["file_id"]
    ).groupBy("file_id")
    file_stats = file_stats.agg(
        count("*").alias("lines_now"),
        _digest(lit(True)).alias("digest_now"),
        _digest(already_imported).alias("digest_of_start"),
        max_by(_line_hash(), "line_no").alias("last_hash"),
        F.sum(octet_length("line_text")).alias("text_bytes"),
    )
    prefix_unchanged = col("digest_of_start") == col("digest")
    version = when(prefix_unchanged, col("version")).otherwise(
        zeroifnull("version") + 1
    )
    imported_count = when(prefix_unchanged, col("lines")).otherwise(0)
    ends_in_new_record = col("lines_now") > greatest(imported_count, lit(HEADER_LINE))
    defer_last_line = recently_modified & ends_in_new_record & ~_all_lines_terminated()
    state_columns = (
        (col("lines_now") - defer_last_line.cast("long")).alias("lines"),
        col("digest_now")
        .bitwiseXOR(col("last_hash") * defer_last_line.cast("long"))
        .alias("digest"),
        defer_last_line.alias("waiting"),
    )
    updated_states = file_states.join(file_stats, "file_id").select(
        "file_id",
        imported_count.alias("lines"),
        struct(
            "path", "modified", "bytes", version.alias("version"), *state_columns
        ).alias("file"),
    )
    new_lines = join_lookup(lines, updated_states, ["file_id"]).filter(
        "line_no <= file.lines"
    )
    new_lines = new_lines.filter(~already_imported | (col("line_no") == HEADER_LINE))
    return new_lines.withColumn("file_id", xxhash64("file.path", "file.version"))


def _all_lines_terminated() -> Column:
    expected_overheads = [
        col("lines_now") * eol_bytes + bom_bytes
        for eol_bytes in _LINE_END_BYTES
        for bom_bytes in _BOM_BYTES
    ]
    return (col("bytes") - col("text_bytes")).isin(expected_overheads)


def _digest(condition: Column) -> Column:
    return bit_xor(when(condition, _line_hash()))


def _line_hash() -> Column:
    return xxhash64("line_no", "line_text")
