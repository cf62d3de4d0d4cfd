"""An immutable snapshot of distinct texts, used to deduplicate later batches.

texts/     Parquet, bucketed by ``digest``: each text with its canonical document id
filters/   Parquet: a binary fuse filter of each bucket's digests; written last
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, explode, lit, pmod, sequence, xxhash64

from kerbflow.llm.fuse_filter import FuseFilter
from kerbflow.llm.tables import MATERIALIZE_CONF
from kerbflow.session import default_settings

# Approximate cap on digests per bucket, and therefore per task that builds or probes a filter.
DIGESTS_PER_BUCKET = 2**20

_TEXT_SCHEMA = "digest binary, keep_id long, text string"
_FILTER_SCHEMA = (
    "bucket long, buckets long, seed long, segment_length long, fingerprints binary"
)


class Snapshot:
    """A deduplication snapshot stored in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self.folder = spark, folder
        self._filters = spark.read.schema(_FILTER_SCHEMA).parquet(f"{folder}/filters")
        self._buckets = self._filters.agg(F.max("buckets")).first()[0] or 1

    @classmethod
    def write(cls, texts: DataFrame, count: int, folder: str) -> "Snapshot":
        """Write ``texts`` (``digest``, ``keep_id``, ``text``) as a snapshot in a new folder.

        ``count`` is the approximate row count, used to choose the number of buckets.
        """
        spark = texts.sparkSession
        n_buckets = _choose_bucket_count(spark, count)
        with _temp_table_name(spark) as name, default_settings(spark, MATERIALIZE_CONF):
            writer = texts.repartition(n_buckets, "digest").write.format("parquet")
            writer.bucketBy(n_buckets, "digest").saveAsTable(
                name, path=f"{folder}/texts"
            )

        def build_filter(bucket_keys: pa.Table) -> pa.Table:
            fuse_filter = FuseFilter.of(bucket_keys["key"].to_numpy())
            row = vars(fuse_filter) | {
                "bucket": bucket_keys["bucket"][0].as_py(),
                "buckets": n_buckets,
            }
            return pa.Table.from_pylist(
                [row | {"fingerprints": fuse_filter.fingerprints.tobytes()}]
            )

        stored_texts = spark.read.schema(_TEXT_SCHEMA).parquet(f"{folder}/texts")
        keys_by_bucket = stored_texts.select(
            _bucket_id(n_buckets), _filter_key()
        ).groupBy("bucket")
        keys_by_bucket.applyInArrow(build_filter, _FILTER_SCHEMA).write.parquet(
            f"{folder}/filters"
        )
        return cls(spark, folder)

    def screen(self, digests: DataFrame, count: int) -> DataFrame:
        """Filter distinct ``digests`` (about ``count`` rows) to those that may be in the snapshot.

        Digests are cogrouped with their bucket's filter. If the batch is larger than the snapshot,
        buckets are split and their filters replicated.
        """
        n_splits = max(self._buckets, _choose_bucket_count(self._spark, count))
        split_ids = sequence("bucket", lit(n_splits - 1), "buckets")
        filters_by_bucket = self._filters.withColumn(
            "bucket", explode(split_ids)
        ).groupBy("bucket")

        def probe_filters(
            bucket_digests: pa.Table, bucket_filters: pa.Table
        ) -> pa.Table:
            is_candidate = np.zeros(len(bucket_digests), bool)
            for row in bucket_filters.to_pylist():
                fingerprints = np.frombuffer(row["fingerprints"], np.uint8)
                fuse_filter = FuseFilter(
                    row["seed"], row["segment_length"], fingerprints
                )
                is_candidate |= fuse_filter.may_contain(
                    bucket_digests["key"].to_numpy()
                )
            return bucket_digests.select(["digest"]).filter(is_candidate)

        digests_by_bucket = digests.select(
            _bucket_id(n_splits), _filter_key(), "digest"
        ).groupBy("bucket")
        return digests_by_bucket.cogroup(filters_by_bucket).applyInArrow(
            probe_filters, "digest binary"
        )

    def confirm(self, candidates: DataFrame) -> DataFrame:
        """Return ``digest`` and ``keep_id`` for candidates that match a stored text byte for byte.

        The bucketed join shuffles only the candidates, not the snapshot's texts.
        """
        with _temp_table_name(self._spark) as name:
            self._spark.sql(
                f"CREATE TABLE {name} ({_TEXT_SCHEMA}) USING parquet "
                f"CLUSTERED BY (digest) INTO {self._buckets} BUCKETS LOCATION :path",
                {"path": f"{self.folder}/texts"},
            )
            stored_texts = self._spark.table(name)
        joined = stored_texts.join(
            candidates.select("digest", col("text").alias("suspect")), "digest"
        )
        # Compare texts after the join: adding text to the join key would prevent a bucketed join.
        text_matches = bool_or(col("text") == col("suspect")).alias("equal")
        return (
            joined.groupBy("digest", "keep_id")
            .agg(text_matches)
            .filter("equal")
            .drop("equal")
        )


def _choose_bucket_count(spark: SparkSession, n_digests: int) -> int:
    """Return a power-of-two bucket count, so that for any two tables one count divides the other."""
    min_buckets = max(
        spark.sparkContext.defaultParallelism, -(-n_digests // DIGESTS_PER_BUCKET)
    )
    return 1 << (min_buckets - 1).bit_length()


def _bucket_id(n_buckets: int) -> Column:
    """Return the bucket id that Spark's ``bucketBy`` assigns to a digest."""
    return pmod(F.hash("digest"), lit(n_buckets)).cast("long").alias("bucket")


def _filter_key() -> Column:
    return xxhash64("digest").alias("key")


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name, since bucketing requires a catalog table.

    The table is dropped on exit, leaving its external data files in place.
    """
    name = f"kerbflow_snapshot_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
