"""SparkSession setup and configuration. The library works with any classic session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Both add per-batch overhead: capturing the Python call site of each expression, and
    # reloading generated code for each streaming query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # A single batch generates more classes than fit in Spark's default cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# A task falls back to sort-based aggregation at this many sketches. Spark's default of 128 is
# below the number of boxes or locations in one hour; 4,096 full sketches take about 100 MB.
SKETCH_AGGREGATION_SETTINGS = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096"
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on the master set by ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_SETTINGS, **(settings or {})}
    )
    return builder.getOrCreate()


def is_local_master(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
