"""Helpers for starting streaming queries, and a handle for managing a running job."""

import threading
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kerbflow.session import default_settings, is_local_master
from kerbflow.sinks.tables import KeyedTable
from kerbflow.streaming.passes import PeriodicQueryRunner
from kerbflow.workspace import SharedPath

# Jobs take a trigger ``interval``, such as "5 seconds" or this constant. Without an interval,
# a job processes all available data and then stops.
ASAP_TRIGGER_INTERVAL = "0 seconds"

_CHECKPOINT_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"

_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A job's queries and the results they maintain. As a context manager, it stops on exit."""

    queries: Sequence[StreamingQuery | PeriodicQueryRunner]
    results: Mapping[str, Callable[[], DataFrame]]

    def read(self, name: str) -> DataFrame:
        """Return the current contents of the named result."""
        return self.results[name]()

    def wait(self) -> "StreamJob":
        """Block until the job ends. If one query fails, stop the others and raise its error."""
        with self:
            while not all([query.awaitTermination(1) for query in self.queries]):
                pass
        return self

    def catch_up(self) -> None:
        """Block until all available data has been written, leaving the job running."""
        for query in self.queries:
            query.processAllAvailable()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    def __enter__(self) -> "StreamJob":
        return self

    def __exit__(self, *error) -> None:
        self.stop()


def start_batches(
    stream: DataFrame,
    store: Callable[[DataFrame, int], None],
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``store`` on each micro-batch. It must be idempotent, as the last batch may be replayed.

    Apply filters and projections to ``stream``: inside ``store`` they are not pushed down to the scan.
    """
    writer = stream.writeStream.foreachBatch(store)
    return start_query(stream.sparkSession, writer, f"{folder}/checkpoint", interval)


def start_appending(
    stream: DataFrame, folder: str, name: str, interval: str | None
) -> StreamJob:
    """Append ``stream`` exactly once to the plain Parquet table ``name`` in ``folder``."""
    spark = stream.sparkSession
    path = f"{folder}/{name}"
    writer = stream.writeStream.format("parquet").option("path", path)
    query = start_query(spark, writer, f"{path}_checkpoint", interval)
    return StreamJob(
        [query], {name: lambda: spark.read.schema(stream.schema).parquet(path)}
    )


def start_merging(
    stream: DataFrame,
    summarize: Callable[[DataFrame], DataFrame],
    table: KeyedTable,
    merge_aggs: Sequence[Column],
    folder: str,
    interval: str | None,
) -> StreamingQuery:
    """Upsert each batch's summaries into ``table``, combining rows by key with ``merge_aggs``.

    Unlike a streaming aggregation, this keeps no executor state, no matter how late rows arrive.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(
            summarize(batch_df),
            batch_id,
            lambda df: df.groupBy(*table.key).agg(*merge_aggs),
        )

    return start_batches(stream, process_batch, folder, interval)


def start_jobs(*start_fns: Callable[[], StreamJob]) -> StreamJob:
    """Start several jobs as one. If any fails to start, stop those already running."""
    combined_job = StreamJob([], {})
    for start in start_fns:
        try:
            job = start()
        except BaseException:
            combined_job.stop()
            raise
        combined_job = StreamJob(
            [*combined_job.queries, *job.queries],
            {**combined_job.results, **job.results},
        )
    return combined_job


def start_query(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Start the query for ``writer``, resuming from ``checkpoint`` if it exists."""
    defaults = {}
    if is_local_master(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
        # With isolation, each query recompiles and warms up generated code on the same few cores.
        defaults["spark.sql.artifact.isolation.enabled"] = "false"
    if SharedPath(spark, checkpoint).scheme() == "file":
        # On a mounted file system, the default manager spawns shell commands for every file rename.
        defaults["spark.sql.streaming.checkpointFileManagerClass"] = (
            _CHECKPOINT_FILE_MANAGER
        )
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    # A query copies the session config at startup, so these settings are only needed until then.
    with _start_lock, default_settings(spark, defaults):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )
