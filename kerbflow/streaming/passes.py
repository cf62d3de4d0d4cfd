"""Periodic query execution for jobs that must act once caught up or while their input is idle.

A streaming query signals neither condition to its batch handler, so these jobs run in *passes*:
each processes all available data, in any number and order of batches, and then runs a callback.
"""

import re
import threading
from collections.abc import Callable

from pyspark.sql.streaming import StreamingQuery

_UNIT_SECONDS = {
    "millisecond": 0.001,
    "second": 1,
    "minute": 60,
    "hour": 3600,
    "day": 86400,
}
_MIN_PAUSE_SECONDS = 0.5


def interval_seconds(interval: str) -> float:
    """Parse an interval string such as ``5 seconds`` into seconds."""
    match = re.fullmatch(
        rf"\s*(\d+(?:\.\d+)?)\s*({'|'.join(_UNIT_SECONDS)})s?\s*", interval
    )
    if not match:
        raise ValueError(
            f"an interval is a number and a unit, such as '5 seconds': {interval}"
        )
    return float(match[1]) * _UNIT_SECONDS[match[2]]


class PeriodicQueryRunner:
    """Every ``interval``, run the query from ``start`` to completion, then call ``on_caught_up``.

    Runs a single pass if there is no interval. The methods mirror those of ``StreamingQuery``.
    """

    def __init__(
        self,
        start: Callable[[], StreamingQuery],
        interval: str | None,
        on_caught_up: Callable[[], None] = lambda: None,
    ):
        self._pause = interval and max(interval_seconds(interval), _MIN_PAUSE_SECONDS)
        self._start, self._caught_up = start, on_caught_up
        self._change = threading.Condition()
        self._begun = 1
        self._finished = 0
        self._wanted = 0
        self._stopping = False
        self._ended = False
        self._error = None
        self.query = start()
        threading.Thread(target=self._run, name="kerbflow passes", daemon=True).start()

    def awaitTermination(self, timeout: float | None = None) -> bool:
        return self._wait_for(lambda: False, timeout)

    def processAllAvailable(self) -> None:
        with self._change:
            target_pass = self._wanted = self._begun + 1
            self._change.notify_all()
        self._wait_for(lambda: self._finished >= target_pass)

    def stop(self) -> None:
        with self._change:
            self._stopping = True
            self._change.notify_all()
        self.query.stop()
        with self._change:
            self._change.wait_for(lambda: self._ended)

    def _run(self) -> None:
        try:
            while self._finish_pass():
                self.query = self._start()
        except Exception as error:
            self._error = error
        finally:
            with self._change:
                self._ended = True
                self._change.notify_all()

    def _finish_pass(self) -> bool:
        """Finish this pass and return whether to run another. A stopped pass skips the callback."""
        if self._stopping:
            self.query.stop()
        self.query.awaitTermination()
        if self._stopping:
            return False
        self._caught_up()
        with self._change:
            self._finished = self._begun
            self._change.notify_all()
            if self._pause is None:
                return False
            self._change.wait_for(
                lambda: self._stopping or self._wanted > self._begun, self._pause
            )
            self._begun += 1
            return not self._stopping

    def _wait_for(
        self, predicate: Callable[[], bool], timeout: float | None = None
    ) -> bool:
        with self._change:
            self._change.wait_for(lambda: self._ended or predicate(), timeout)
        if self._error is not None:
            raise self._error
        return self._ended
