"""Run the feed and both monitors in a single Spark session."""

from pyspark.sql import DataFrame

from kerbflow.box import Bounds, Box
from kerbflow.sources.topics import Topic
from kerbflow.streaming.feed import start_feed
from kerbflow.streaming.jobs import ASAP_TRIGGER_INTERVAL, StreamJob, start_jobs
from kerbflow.streaming.monitors import (
    MonitorOptions,
    start_area_monitor,
    start_vehicle_monitor,
)


def start_deployment(
    lines: DataFrame,
    topic: Topic,
    folder: str,
    bounds: Bounds,
    interval: str = ASAP_TRIGGER_INTERVAL,
) -> StreamJob:
    """Publish a stream of export lines to ``topic`` while both monitors consume it.

    The results are ``rejected_lines`` and the monitors' tables, prefixed with ``area_`` or
    ``vehicle_``. The feed is the job's first query, so ``catch_up`` returns only after the
    monitors have processed the feed's entire backlog.
    """
    # Validate the bounds before the feed publishes anything.
    Box.of(bounds)
    spark = lines.sparkSession
    options = MonitorOptions(interval)

    def start_area_job() -> StreamJob:
        return _prefix_results(
            "area", start_area_monitor(spark, topic, f"{folder}/area", bounds, options)
        )

    def start_vehicle_job() -> StreamJob:
        job = start_vehicle_monitor(spark, topic, f"{folder}/vehicle", options=options)
        return _prefix_results("vehicle", job)

    def start_feed_job() -> StreamJob:
        return start_feed(lines, topic, f"{folder}/feed", interval)

    return start_jobs(start_feed_job, start_area_job, start_vehicle_job)


def _prefix_results(prefix: str, job: StreamJob) -> StreamJob:
    return StreamJob(
        job.queries, {f"{prefix}_{name}": read for name, read in job.results.items()}
    )
