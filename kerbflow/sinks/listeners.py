"""Listeners that forward a batch to additional sinks after a monitor writes it to a table."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

# Called with the table name, the batch's rows and the batch ID.
Listener = Callable[[str, DataFrame, int], None]

CASSANDRA_FORMAT = "org.apache.spark.sql.cassandra"


def print_batch(table: str, rows: DataFrame, batch_id: int) -> None:
    """Show the first rows of a batch on the console."""
    print(f"{table}, batch {batch_id}")
    rows.show(truncate=False)


@dataclass(frozen=True)
class CassandraBatchWriter:
    """Write each batch to the table of the same name. Requires ``spark-cassandra-connector``.

    Cassandra inserts are upserts, so replaying a batch is safe. To match existing tables,
    ``tables`` overrides the target table name and ``columns`` lists the columns to write, as SQL
    expressions such as ``window_start AS start``. Both are keyed by the monitor's table name.
    ``host`` and ``port`` default to the session's connector settings.
    """

    keyspace: str
    tables: Mapping[str, str] = field(default_factory=dict)
    columns: Mapping[str, Sequence[str]] = field(default_factory=dict)
    host: str | None = None
    port: int | None = None

    def __call__(self, table: str, rows: DataFrame, batch_id: int) -> None:
        projected = rows.selectExpr(*self.columns.get(table) or ["*"])
        writer = projected.write.format(CASSANDRA_FORMAT).mode("append")
        for name, value in {"host": self.host, "port": self.port}.items():
            if value is not None:
                writer.option(f"spark.cassandra.connection.{name}", value)
        writer.options(
            keyspace=self.keyspace, table=self.tables.get(table, table)
        ).save()
