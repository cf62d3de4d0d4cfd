"""Vehicle telemetry analytics on Spark, for batch tables and live message streams."""

from kerbflow.box import Box

__all__ = ["Box"]
