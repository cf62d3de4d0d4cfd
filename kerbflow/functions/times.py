"""Epoch-aligned time windows with an inclusive start and an exclusive end."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, pmod, timestamp_micros, unix_micros

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 3600


def floor_time(timestamp: Column | str, seconds: int) -> Column:
    """Round ``timestamp`` down to a multiple of ``seconds`` since the epoch."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(seconds * MICROS_PER_SECOND)))


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    return timestamp_micros(unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / MICROS_PER_SECOND


def time_id_sort_key(time_col: str, id_col: str) -> Column:
    """Pack (timestamp, id) into a numeric sort key. Unlike a struct, it allows hash aggregation."""
    return expr(f"unix_micros({time_col}) * {2**64}BD + {id_col}")


@dataclass(frozen=True)
class Windows:
    """Windows of length ``seconds`` that slide every ``slide`` seconds; tumbling by default.

    A window is identified by its start time. Unlike the ``F.window`` struct, this gives a single
    primitive grouping key and allows windows of different lengths in the same projection.
    """

    seconds: int
    slide: int | None = None

    def __post_init__(self):
        if self.slide is None:
            object.__setattr__(self, "slide", self.seconds)
        if not 0 < self.slide <= self.seconds or self.seconds % self.slide:
            raise ValueError(
                f"a window of {self.seconds} s must be a positive multiple "
                f"of its slide of {self.slide} s"
            )

    @property
    def overlap(self) -> bool:
        return self.slide < self.seconds

    def newest_start(self, timestamp: Column | str) -> Column:
        """Return the start of the latest window containing ``timestamp``."""
        return floor_time(timestamp, self.slide)

    def starts(self, timestamp: Column | str) -> list[Column]:
        """Return the start of every window containing ``timestamp``."""
        latest_start = self.newest_start(timestamp)
        offsets = range(self.slide, self.seconds, self.slide)
        return [
            latest_start,
            *(add_seconds(latest_start, -offset) for offset in offsets),
        ]

    def end(self, start: Column | str = "window_start") -> Column:
        return add_seconds(start, self.seconds)


TEN_SECONDS = Windows(10)
THIRTY_SECONDS = Windows(30)
