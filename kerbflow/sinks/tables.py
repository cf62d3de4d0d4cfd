"""Parquet tables with one ``batch_id=N`` partition per written batch.

Any Parquet reader can open them. The table types differ only in how current rows are resolved.
Each table supports a single writer at a time, and committed batches are never rewritten.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    floor,
    lit,
    pmod,
    rank,
    unix_seconds,
    zeroifnull,
)
from pyspark.sql.types import LongType, StructField, StructType

from kerbflow.functions.times import HOUR
from kerbflow.operators.joins import join_lookup, semi_join_null_safe
from kerbflow.workspace import SharedPath, cached

HOURS_PER_YEAR = 366 * 24

Combine = Callable[[DataFrame], DataFrame]


class AppendTable:
    """Append-only table that exposes the rows of all committed batches.

    With ``time_column``, each batch is partitioned by the hour of that column, and lookups scan
    only the matching hour partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        time_column: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.time_column = time_column
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._files = SharedPath(spark, path)

    def write(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Write ``df`` as batch ``batch_id``, which defaults to the next ID."""
        last_batch_id = self.last_batch()
        if batch_id is None:
            batch_id = 0 if last_batch_id is None else last_batch_id + 1
        if last_batch_id is not None and batch_id < last_batch_id:
            raise ValueError(
                f"{self.path} cannot go back from batch {last_batch_id} to {batch_id}"
            )
        if batch_id == last_batch_id:
            return
        batch_dir = f"batch_id={batch_id}"
        if self._files.has(batch_dir):
            self._files.move(batch_dir, f"_unfinished-{uuid.uuid4().hex}")
        df = df.select(*self.schema.names)
        writer = df.write
        if self.time_column:
            writer = df.select("*", self._hour()).write.partitionBy("hour")
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        writer.parquet(f"{self.path}/{batch_dir}")

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows, or the table as it was prior to batch ``before``."""
        batch_ids = self.batches(before)
        return self._current(self._scan(batch_ids), batch_ids)

    def read_batches(self, *batch_ids: int) -> DataFrame:
        """Read the rows written by the given committed batches."""
        return self._scan(batch_ids).select(*self.schema.names)

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in order. Only the last batch can be uncommitted."""
        name_parts = (name.partition("=") for name in self._files.children())
        batch_ids = sorted(
            int(value) for column, _, value in name_parts if column == "batch_id"
        )
        if batch_ids and not self._files.has(f"batch_id={batch_ids[-1]}/_SUCCESS"):
            batch_ids.pop()
        return [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]

    def last_batch(self, before: int | None = None) -> int | None:
        return max(self.batches(before), default=None)

    def lookup(
        self, df: DataFrame, key: Sequence[str], before: int | None = None
    ) -> DataFrame:
        """Return the stored rows that match ``df`` on ``key``, using null-safe equality.

        If the table has a time column, all rows for a key must fall in the same hour.
        """
        batch_ids = self.batches(before)
        return self._current(
            semi_join_null_safe(self._hours_of(df, batch_ids), df, key), batch_ids
        )

    def unseen(
        self, df: DataFrame, key: Sequence[str], before: int | None = None
    ) -> DataFrame:
        """Anti-join ``df`` with the table. Each ``key`` must be non-null and have one timestamp."""
        existing = self._hours_of(df, self.batches(before))
        return df.join(existing.select(*key), list(key), "left_anti")

    def _current(self, versions: DataFrame, batch_ids: Sequence[int]) -> DataFrame:
        current = self._newest(versions) if len(batch_ids) > 1 else versions
        return current.select(*self.schema.names)

    def _newest(self, versions: DataFrame) -> DataFrame:
        """Return the rows in ``versions`` that are not superseded by a later batch."""
        return versions

    def _scan(self, batch_ids: Sequence[int]) -> DataFrame:
        partition_fields = [
            StructField(name, LongType()) for name in ("batch_id", "hour")
        ]
        reader = self.spark.read.schema(
            StructType([*self.schema.fields, *partition_fields])
        )
        if not batch_ids:
            return reader.parquet().limit(0)
        paths = (f"{self.path}/batch_id={batch_id}" for batch_id in batch_ids)
        return reader.option("basePath", self.path).parquet(*paths)

    def _hour(self) -> Column:
        """Return the epoch hour modulo one year, to bound the partition count for any timestamp."""
        epoch_hour = floor(unix_seconds(self.time_column) / HOUR)
        return pmod(zeroifnull(epoch_hour), lit(HOURS_PER_YEAR)).alias("hour")

    def _hours_of(self, df: DataFrame, batch_ids: Sequence[int]) -> DataFrame:
        """Scan the given batches, pruned to the hours in ``df`` if there is a time column."""
        if not self.time_column:
            return self._scan(batch_ids)
        # Dynamic partition pruning applies only if the other join side is filtered and broadcast.
        hours = df.groupBy(self._hour()).count().filter("count > 0")
        return self._scan(batch_ids).join(broadcast(hours), "hour", "left_semi")


class SnapshotTable(AppendTable):
    """Table that exposes only its latest batch, so every write replaces the whole table."""

    def batches(self, before: int | None = None) -> list[int]:
        return super().batches(before)[-1:]

    def merge(self, df: DataFrame, batch_id: int, combine: Combine) -> None:
        """Merge ``df`` with the previous snapshot using ``combine`` and write the result.

        ``df`` must be pre-aggregated.
        """
        if self.batches(before=batch_id):
            df = combine(
                self.read(before=batch_id).union(df.select(*self.schema.names))
            )
        self.write(df, batch_id)


class KeyedTable(AppendTable):
    """Upsert table that exposes each key's rows from the latest batch containing that key.

    A key maps to one row or a small group of rows. Key comparison is null-safe. If the table has
    a time column, all rows for a key must fall in the same hour.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        time_column: str | None = None,
    ):
        super().__init__(spark, path, schema, time_column)
        self.key = list(key)

    def merge(self, df: DataFrame, batch_id: int, combine: Combine) -> None:
        """Merge ``df`` with the existing rows for its keys using ``combine`` and upsert the result.

        ``df`` must be pre-aggregated. The ``stored`` column flags existing rows for ``combine``.
        """
        df = df.select(*self.schema.names, lit(False).alias("stored"))
        if not self.batches(before=batch_id):
            self.write(df, batch_id)
            return
        with cached(df):
            existing = self.lookup(df, self.key, batch_id).withColumn(
                "stored", lit(True)
            )
            self.write(combine(existing.union(df)), batch_id)

    def _newest(self, versions: DataFrame) -> DataFrame:
        version_rank = rank().over(
            Window.partitionBy(*self.key).orderBy(desc("batch_id"))
        )
        return versions.withColumn("_age", version_rank).filter(col("_age") == 1)


class FileTable(AppendTable):
    """Table that exposes the latest batch for each ``file_id``, with any number of rows per file."""

    def _newest(self, versions: DataFrame) -> DataFrame:
        latest_batches = versions.groupBy("file_id").agg(
            F.max("batch_id").alias("batch_id")
        )
        return join_lookup(versions, latest_batches, ["file_id", "batch_id"])
