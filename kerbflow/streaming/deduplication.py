"""Deduplicate a stream of records, regardless of how often or how late they are redelivered."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, min_by

from kerbflow.functions.times import time_id_sort_key
from kerbflow.schema import NUMBER_FIELDS, READINGS
from kerbflow.sinks.tables import AppendTable, KeyedTable
from kerbflow.streaming.jobs import StreamJob, start_batches
from kerbflow.workspace import cached

RECORD = ("event_time", "vehicle_id", "vehicle_type", *NUMBER_FIELDS)


def start_deduplication(
    readings: DataFrame, folder: str, interval: str | None = None
) -> StreamJob:
    """Maintain the ``records`` table with each record's first delivery and ``deliveries`` count.

    Duplicates can arrive arbitrarily late, so deduplication state is kept in time-partitioned
    tables rather than in executor state. A row with a repeated ``reading_id`` is a duplicate
    write and does not count as another delivery.
    """
    spark = readings.sparkSession
    seen_schema = "reading_id bigint, ingest_time timestamp"
    seen_ids = AppendTable(spark, f"{folder}/seen", seen_schema, "ingest_time")
    records_schema = f"{READINGS}, deliveries bigint"
    records = KeyedTable(
        spark, f"{folder}/records", records_schema, RECORD, "event_time"
    )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch.distinct()) as deliveries:
            new_deliveries = seen_ids.unseen(
                deliveries, ["reading_id"], before=batch_id
            )
            deduplicated = _first_deliveries(
                new_deliveries.withColumn("deliveries", lit(1))
            )
            records.merge(deduplicated, batch_id, _first_deliveries)
            seen_ids.write(new_deliveries, batch_id)

    return StreamJob(
        [start_batches(readings, upsert_batch, folder, interval)],
        {"records": records.read},
    )


def _first_deliveries(deliveries: DataFrame) -> DataFrame:
    return (
        deliveries.withColumn("arrival", time_id_sort_key("ingest_time", "reading_id"))
        .groupBy(*RECORD)
        .agg(
            min_by("reading_id", "arrival").alias("reading_id"),
            F.min("ingest_time").alias("ingest_time"),
            F.sum("deliveries").alias("deliveries"),
        )
    )
