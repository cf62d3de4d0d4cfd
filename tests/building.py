"""Builders for small test inputs. All vehicles, positions and messages are synthetic."""

import itertools
import json
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kerbflow import schema
from kerbflow.sources.tables import stream_parquet
from kerbflow.workspace import new_folder

BASE_TIME = datetime(2025, 3, 5, tzinfo=timezone.utc)
INSIDE_HUB = {"latitude": 39.752, "longitude": -104.97}
OUTSIDE_HUB = {"latitude": 39.8, "longitude": -105.0}

TABLE_COLUMNS = {
    "vehicle_readings": schema.READINGS,
    "vehicle_messages": schema.MESSAGES,
    "vehicle_csv_lines": schema.EXPORT_LINES,
    "area_boxes": schema.BOXES,
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_DEFAULT_MEASUREMENTS = {
    "speed_kmh": 30.0,
    "acceleration": 0.5,
    "distance": 1.0,
    "odometer": 2.0,
    "pos": 3.0,
}
_id_counter = itertools.count(1)


def timestamp_at(seconds: float) -> datetime:
    return BASE_TIME + timedelta(seconds=seconds)


def make_reading(second: float = 0, **overrides) -> dict:
    """Build a valid reading inside the hub, with a monotonically increasing ``reading_id``."""
    times = {"ingest_time": timestamp_at(second), "event_time": timestamp_at(second)}
    vehicle = {"vehicle_id": "veh1", "vehicle_type": "bus"}
    return {
        "reading_id": next(_id_counter),
        **times,
        **vehicle,
        **INSIDE_HUB,
        **_DEFAULT_MEASUREMENTS,
        **overrides,
    }


def make_payload(without: str | None = None, **overrides) -> bytes:
    """Build a JSON payload that defaults to a complete record inside the hub."""
    string_fields = {"timestamp": "2025-03-05 00:00:00", "id": "veh1", "type": "bus"}
    fields = {**string_fields, **INSIDE_HUB, **_DEFAULT_MEASUREMENTS, **overrides}
    fields.pop(without, None)
    return json.dumps(fields).encode()


def make_message(
    payload: bytes | None, second: float = 0, partition: int = 0, offset=None
) -> dict:
    return {
        "topic_partition": partition,
        "topic_offset": next(_id_counter) if offset is None else offset,
        "ingest_time": timestamp_at(second),
        "payload": payload,
    }


def make_csv_lines(file_id: int, *data_lines: str) -> list[dict]:
    """Build one row per line of a CSV file: a header followed by ``data_lines``."""
    lines = enumerate([",".join(schema.RECORD_FIELDS), *data_lines], start=1)
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for line_no, text in lines
    ]


def make_arrow_table(rows: list[dict], schema_ddl: str) -> pa.Table:
    fields = (column.split() for column in schema_ddl.split(", "))
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[data_type]) for name, data_type in fields
    )
    return pa.Table.from_pylist(rows, arrow_schema)


def make_dataframe(
    spark, rows: list[dict], schema_ddl: str = schema.READINGS
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema_ddl))


def write_tables(folder: Path, files: int = 1, **tables: list[dict]) -> str:
    """Write each table under ``folder`` as ``files`` Parquet files; omitted tables are empty."""
    for name, schema_ddl in TABLE_COLUMNS.items():
        path = folder / f"{name}.parquet"
        path.mkdir(parents=True)
        for index in range(files):
            part_rows = tables.get(name, [])[index::files]
            pq.write_table(
                make_arrow_table(part_rows, schema_ddl), path / f"part-{index}.parquet"
            )
    return str(folder)


def run_in_batches(df: DataFrame, batch_col, start_job):
    """Stream ``df`` through the job from ``start_job``, one micro-batch per ``batch_col`` value."""
    folder = Path(new_folder(df.sparkSession, "batches"))
    df.withColumn("delivery", batch_col).write.partitionBy("delivery").parquet(
        f"{folder}/waiting"
    )
    staged_paths = {
        int(path.name.partition("=")[2]): path for path in folder.glob("waiting/*=*")
    }
    (folder / "arrived").mkdir()
    with start_job(
        stream_parquet(df.sparkSession, f"{folder}/arrived", df.schema)
    ) as job:
        for batch_id in sorted(staged_paths):
            staged_paths[batch_id].rename(folder / "arrived" / str(batch_id))
            job.catch_up()
    return job


def run_batches(
    spark, batches: list[list[dict]], start_job, schema_ddl: str = schema.READINGS
):
    """Stream ``batches`` in order through the job from ``start_job``."""
    tagged_rows = [
        {**row, "batch": batch_id}
        for batch_id, rows in enumerate(batches)
        for row in rows
    ]
    df = make_dataframe(spark, tagged_rows, f"{schema_ddl}, batch bigint")
    return run_in_batches(
        df, col("batch"), lambda stream: start_job(stream.drop("batch"))
    )
