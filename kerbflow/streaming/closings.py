"""Write-ahead log of the windows a job has closed, used for crash recovery."""

import re
from collections.abc import Callable

from pyspark.sql import SparkSession

from kerbflow.workspace import SharedPath

# Sentinel timestamp in epoch microseconds, earlier than any window.
MIN_INSTANT = -(2**62)

_MARKER_PATTERN = re.compile(r"closing_(\d+)_from_(-?\d+)_until_(-?\d+)")


class WindowCloseLog:
    """Call ``emit(sequence_number, since, until)`` for the windows ending in each closed range.

    Each time range is logged before it is emitted, so a failed emit is retried on restart.
    """

    def __init__(
        self, spark: SparkSession, path: str, emit: Callable[[int, int, int], None]
    ):
        self._files = SharedPath(spark, path)
        self._emit = emit
        markers = filter(None, map(_MARKER_PATTERN.fullmatch, self._files.children()))
        self._last = max(
            (tuple(map(int, marker.groups())) for marker in markers), default=None
        )
        if self._last:
            self._complete(*self._last)

    @property
    def until(self) -> int:
        """The high-water mark: windows ending at or before this timestamp are closed."""
        return self._last[2] if self._last else MIN_INSTANT

    def close(self, until: int) -> None:
        if until > self.until:
            self._last = (self._last[0] + 1 if self._last else 0, self.until, until)
            self._complete(*self._last)

    def _complete(self, sequence_number: int, since: int, until: int) -> None:
        marker = f"closing_{sequence_number}_from_{since}_until_{until}"
        if not self._files.has(f"{marker}_done"):
            self._files.make_marker(marker)
            self._emit(sequence_number, since, until)
            self._files.make_marker(f"{marker}_done")
