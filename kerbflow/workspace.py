"""Shared storage for checkpoints and intermediate tables, accessible to all executors."""

import atexit
import functools
import hashlib
import logging
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from kerbflow.session import is_local_master

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


class SharedPath:
    """A path on any file system that Spark is configured for."""

    def __init__(self, spark: SparkSession, path: str):
        self._java = functools.partial(getattr, spark._jvm)
        self._hadoop_path = self._java("org.apache.hadoop.fs.Path")
        self._path = self._hadoop_path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def scheme(self) -> str:
        return self._files.getUri().getScheme()

    def uri(self) -> str:
        """Return the fully qualified URI, as required by non-Spark readers."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def has(self, child: str) -> bool:
        return self._files.exists(self._child(child))

    def children(self) -> list[str]:
        """List the entry names in this folder, or return an empty list if it does not exist."""
        if not self._files.exists(self._path):
            return []
        # Fetch as a single string: one JVM call per entry would soon take longer than a micro-batch.
        statuses = self._files.listStatus(self._path)
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        path_seq = self._java("scala.collection.immutable.ArraySeq").unsafeWrapArray(
            paths
        )
        return [
            path.rpartition("/")[2] for path in path_seq.mkString("\n").splitlines()
        ]

    def modified_millis(self, child: str) -> int:
        return self._files.getFileStatus(self._child(child)).getModificationTime()

    def make_folder(self, child: str) -> None:
        self._files.mkdirs(self._child(child))

    def make_marker(self, child: str) -> None:
        """Create an empty marker file if it does not already exist."""
        self._files.createNewFile(self._child(child))

    def move(self, child: str, target: str) -> None:
        if not self._files.rename(self._child(child), self._child(target)):
            raise OSError(f"could not move {child} to {target} in {self._path}")

    def remove(self, child: str) -> None:
        """Recursively delete a subfolder. Callers must have named and written it in this run."""
        self._files.delete(self._child(child), True)

    def _child(self, name: str):
        return self._hadoop_path(self._path, name)


def shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session on a single machine gets a temporary folder when the setting is missing. On a
    cluster such a folder would vanish with its executor, so there the setting is required.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local_master(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="kerbflow-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    spark.sparkContext.setCheckpointDir(f"file:{temp_dir}")
    return spark.sparkContext.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared folder."""
    folder = f"{shared_folder(spark)}/{_unique_name(label)}"
    log.info("writing to %s", folder)
    return folder


def claim_folder(spark: SparkSession, folder: str, setup: str) -> None:
    """Mark a job's ``folder`` with a hash of ``setup``; raise if it already has a different one.

    Otherwise Spark would resume with a different box or windows and mix old and new results.
    """
    job_path = SharedPath(spark, folder)
    marker = f"_setup_{hashlib.sha256(setup.encode()).hexdigest()[:16]}"
    if any(
        name.startswith("_setup_") and name != marker for name in job_path.children()
    ):
        raise ValueError(
            f"{folder} belongs to a job that was set up differently, not as {setup}"
        )
    job_path.make_marker(marker)


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a temporary folder under the shared folder and delete it on exit."""
    root = shared_folder(spark)
    name = _unique_name(label)
    parent = SharedPath(spark, root)
    parent.make_folder(name)
    try:
        yield f"{root}/{name}"
    finally:
        parent.remove(name)


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so that they survive executor loss."""
    spark = rows.sparkSession
    folder = shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _unique_name(label: str) -> str:
    return f"kerbflow-{label}-{uuid.uuid4().hex}"
