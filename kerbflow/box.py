"""Bounding box for a monitored area."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, fields

from pyspark.sql import Column
from pyspark.sql.functions import col

# lat_min, lat_max, lon_min and lon_max, as numbers or numeric strings.
Bounds = Sequence[float | str]


@dataclass(frozen=True)
class Box:
    """A bounding box in degrees, with exclusive bounds.

    Bounds may be numbers or numeric strings. Missing, non-numeric and inverted bounds raise
    ``ValueError``, so a job cannot start with an empty box.
    """

    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float

    def __post_init__(self):
        for bound in fields(self):
            object.__setattr__(
                self, bound.name, _parse_degrees(bound.name, getattr(self, bound.name))
            )
        if self.lat_min >= self.lat_max:
            raise ValueError(
                f"lat_min {self.lat_min} must be below lat_max {self.lat_max}"
            )
        if self.lon_min >= self.lon_max:
            raise ValueError(
                f"lon_min {self.lon_min} must be below lon_max {self.lon_max}"
            )

    @classmethod
    def of(cls, bounds: Bounds) -> "Box":
        if bounds is None or isinstance(bounds, str) or len(bounds) != 4:
            raise ValueError(
                f"a box needs lat_min, lat_max, lon_min and lon_max, not {bounds!r}"
            )
        return cls(*bounds)

    def holds(self) -> Column:
        """Return a predicate for rows strictly inside the box. Supports Parquet filter pushdown."""
        latitude = col("latitude")
        longitude = col("longitude")
        return (
            (latitude > self.lat_min)
            & (latitude < self.lat_max)
            & (longitude > self.lon_min)
            & (longitude < self.lon_max)
        )


def _parse_degrees(name: str, value) -> float:
    if value is None:
        raise ValueError(f"{name} is missing")
    try:
        degrees = float(value)
    except (TypeError, ValueError):
        degrees = math.nan
    if not math.isfinite(degrees):
        raise ValueError(f"{name} must be a finite number, not {value!r}")
    return degrees
