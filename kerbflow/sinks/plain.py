"""Plain Parquet tables with one copy of each current row, readable without this library.

Consumers read ``PATH/current``. New data is written to a staging directory and then moved into
place, as with Spark's dynamic partition overwrite. Unlike an overwrite, this never deletes data
from an earlier run: it is archived in ``PATH/_replaced``, outside the read path.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from kerbflow.workspace import SharedPath


class PlainTable:
    def __init__(self, spark: SparkSession, path: str):
        self._path = path
        self._files = SharedPath(spark, path)
        self._written_here: set[str] = set()

    def replace(self, df: DataFrame) -> None:
        """Replace the whole table with ``df``, which may be derived from this table."""
        staging_dir = f"_next-{uuid.uuid4().hex}"
        df.write.parquet(f"{self._path}/{staging_dir}")
        self._put(staging_dir, "current")

    def replace_partitions(self, df: DataFrame, column: str) -> None:
        """Partition ``df`` by ``column`` and replace only the partitions present in it."""
        staging_dir = f"_next-{uuid.uuid4().hex}"
        df.hint("rebalance", column).write.partitionBy(column).parquet(
            f"{self._path}/{staging_dir}"
        )
        self._files.make_folder("current")
        for name in SharedPath(
            df.sparkSession, f"{self._path}/{staging_dir}"
        ).children():
            if name.startswith(f"{column}="):
                self._put(f"{staging_dir}/{name}", f"current/{name}")
        self._files.remove(staging_dir)

    def _put(self, staging_dir: str, target_dir: str) -> None:
        if target_dir in self._written_here:
            self._files.remove(target_dir)
        elif self._files.has(target_dir):
            self._files.make_folder("_replaced")
            self._files.move(target_dir, f"_replaced/{uuid.uuid4().hex}")
        self._files.move(staging_dir, target_dir)
        self._written_here.add(target_dir)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the plain table at ``path`` with ``df`` and read it back."""
    PlainTable(df.sparkSession, path).replace(df)
    return df.sparkSession.read.schema(df.schema).parquet(f"{path}/current")
