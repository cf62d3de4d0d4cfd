"""Readers for the four input tables in a data directory, each a Parquet file or directory."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbflow import schema
from kerbflow.workspace import SharedPath

# Maximum micro-batch size, so a restart reprocesses one batch rather than the whole backlog.
BATCH_BYTES = 512 * 2**30


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schema.READINGS).parquet(
        table_path(data_dir, "vehicle_readings")
    )


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schema.MESSAGES).parquet(
        table_path(data_dir, "vehicle_messages")
    )


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schema.EXPORT_LINES).parquet(
        table_path(data_dir, "vehicle_csv_lines")
    )


def read_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schema.BOXES).parquet(table_path(data_dir, "area_boxes"))


def stream_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_parquet(
        spark, table_path(data_dir, "vehicle_readings"), schema.READINGS
    )


def stream_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_parquet(
        spark, table_path(data_dir, "vehicle_csv_lines"), schema.EXPORT_LINES
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    columns: StructType | str,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream a Parquet file, or a directory tree including files that are added later.

    Batches are capped at ``batch_bytes`` (default ``BATCH_BYTES``) but contain at least one file.
    """
    if SharedPath(spark, path).is_file():
        # The file source accepts only directories and globs, so use a glob that matches one file.
        parent, separator, filename = re.sub(
            r"[\\{}\[\]*?,]", r"\\\g<0>", path
        ).rpartition("/")
        path = f"{parent}{separator}{{{filename}}}"
    reader = spark.readStream.schema(columns).option("recursiveFileLookup", True)
    reader = reader.option("maxBytesPerTrigger", batch_bytes or BATCH_BYTES)
    # By default, Spark silently skips files more than a week older than the latest file seen.
    return reader.option("maxFileAge", "36500d").parquet(path)
