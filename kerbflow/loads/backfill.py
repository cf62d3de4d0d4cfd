"""Backfill the monitor tables from CSV exports using event time.

Records go through the same JSON messages and result definitions as live data, so a backfill
cannot drift from what the streaming monitors would have written.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from kerbflow.box import Box
from kerbflow.operators.filters import within_speed_cap
from kerbflow.sinks.plain import replace_table
from kerbflow.sources.exports import lines_to_messages, with_valid_event_time
from kerbflow.sources.messages import parse_messages
from kerbflow.streaming.monitors import AREA_FIELDS, area_results, vehicle_results
from kerbflow.streaming.results import Result, explode_to_groups, summarize_groups
from kerbflow.workspace import cached


def backfill_area_monitor(
    lines: DataFrame, box: Box, folder: str
) -> dict[str, DataFrame]:
    """Overwrite and return the ``statistics`` and ``top_locations`` tables in ``folder``."""
    records = _round_trip_messages(lines, AREA_FIELDS, folder).filter(
        within_speed_cap()
    )
    return _overwrite_results(records, area_results(box), folder)


def backfill_vehicle_monitor(lines: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Overwrite and return the ``statistics`` and ``top_locations`` tables in ``folder``."""
    records = _round_trip_messages(lines, ["id", *AREA_FIELDS], folder)
    return _overwrite_results(records, vehicle_results(), folder)


def _round_trip_messages(
    lines: DataFrame, fields: Sequence[str], folder: str
) -> DataFrame:
    """Write ``lines`` as JSON messages and parse them back into records.

    The feed only sends complete records, so only the required ``fields`` need to be parsed.
    """
    messages = replace_table(lines_to_messages(lines), f"{folder}/messages")
    return with_valid_event_time(parse_messages(messages, ["timestamp", *fields]))


def _overwrite_results(
    records: DataFrame, results: Sequence[Result], folder: str
) -> dict[str, DataFrame]:
    with cached(
        summarize_groups(explode_to_groups(records, results, "event_time"))
    ) as groups:
        tables = {
            result.name: result.rows(result.share_of(groups)) for result in results
        }
        return {
            name: replace_table(df, f"{folder}/{name}") for name, df in tables.items()
        }
