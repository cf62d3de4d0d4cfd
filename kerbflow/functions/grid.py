"""Spatial grids for aggregating positions, and great-circle distances.

The *fine* grid rounds to 3 decimals with ties away from zero; the area monitor uses it. The
*coarse* grid rounds to 2 decimals with ties towards positive infinity; the vehicle monitor uses
it. For example, at 2 decimals, -104.975 is -104.98 by the first rule and -104.97 by the second.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asin,
    coalesce,
    col,
    concat,
    cos,
    floor,
    greatest,
    lit,
    nanvl,
    pi,
    radians,
    regexp_replace,
    rint,
    sin,
    sqrt,
    transform,
    when,
)

from kerbflow.functions.values import as_column
from kerbflow.schema import LOCATION

FINE_DECIMALS = 3
COARSE_DECIMALS = 2
EARTH_RADIUS_METRES = 6_371_000.0


def round_half_away(value: Column | str, decimals: int = FINE_DECIMALS) -> Column:
    """Round half away from zero, based on the value's decimal representation.

    Equivalent to ``F.round``, which converts every value to a string and a BigDecimal and so
    costs more than the downstream aggregation. Here, division yields the double that represents
    the midpoint, and a single comparison decides the rounding direction. This is exact for
    midpoints of up to 15 digits; larger values fall back to ``F.round``.
    """
    value = as_column(value)
    scale = _scale_factor(decimals)
    magnitude = F.abs(value)
    floored = floor(magnitude * scale)
    steps = floored + (magnitude >= (floored + 0.5) / scale).cast("bigint")
    rounded = when(value < 0, -steps).otherwise(steps) / scale
    return when(magnitude < 1e13 / scale, rounded).otherwise(F.round(value, decimals))


def round_half_up(value: Column | str, decimals: int = COARSE_DECIMALS) -> Column:
    """Compute ``floor(x * scale + 0.5) / scale`` in double precision."""
    scale = _scale_factor(decimals)
    shifted = as_column(value) * scale + 0.5
    # Doubles from 2**52 up are already integers, and ``F.floor`` would clamp to the bigint range.
    return when(F.abs(shifted) < 2.0**52, floor(shifted)).otherwise(shifted) / scale


def fine_location(decimals: int = FINE_DECIMALS) -> dict[str, Column]:
    """Return ``withColumns`` expressions that snap latitude and longitude to the fine grid."""
    return {name: round_half_away(name, decimals) for name in LOCATION}


def coarse_location(decimals: int = COARSE_DECIMALS) -> dict[str, Column]:
    """Return ``withColumns`` expressions that snap latitude and longitude to the coarse grid."""
    return {name: round_half_up(name, decimals) for name in LOCATION}


def grid_index(rounded: Column | str, decimals: int) -> Column:
    """Return the grid index of a rounded coordinate. Adjacent indices differ by exactly 1."""
    return rint(as_column(rounded) * _scale_factor(decimals))


def are_neighbours(
    left_cols: Sequence[str], right_cols: Sequence[str], decimals: int
) -> Column:
    """Check whether two grid locations, each a column pair, are adjacent (including diagonally)."""
    deltas = (
        F.abs(grid_index(a, decimals) - grid_index(b, decimals))
        for a, b in zip(left_cols, right_cols)
    )
    return greatest(*deltas) == 1


def format_decimal(value: Column | str) -> Column:
    """Format as the shortest string with at least one decimal place: ``39.7``, ``-105.0``, ``0.0``.

    Spark uses scientific notation outside 0.001 to 10 million. Those values are converted to
    plain notation if they fit in 38 digits.
    """
    text = as_column(value).cast("string")
    padded = text.try_cast("decimal(38,6)").cast("string")
    plain = regexp_replace(padded, r"(?<=[0-9])0+\z", "")
    return when(text.contains("E"), coalesce(plain, text)).otherwise(text)


def format_location(latitude: Column | str, longitude: Column | str) -> Column:
    """Format a location as ``39.7 -105.0``."""
    return concat(format_decimal(latitude), lit(" "), format_decimal(longitude))


def format_top_locations(top_locations: Column | str) -> Column:
    """An array of (latitude, longitude, freq) as ``[(39.7 -105.0,3), (39.71 -104.99,1)]``."""

    def format_entry(entry: Column) -> Column:
        location = format_location(entry["latitude"], entry["longitude"])
        return concat(
            lit("("), location, lit(","), entry["freq"].cast("string"), lit(")")
        )

    return concat(
        lit("["), array_join(transform(top_locations, format_entry), ", "), lit("]")
    )


def great_circle_metres(
    from_lat: str, from_lon: str, to_lat: str, to_lon: str
) -> Column:
    """Return the haversine distance in metres between two positions given in degrees."""
    sin_half_dlat = sin(radians(col(to_lat) - col(from_lat)) / 2)
    sin_half_dlon = sin(radians(col(to_lon) - col(from_lon)) / 2)
    cos_lat_product = cos(radians(from_lat)) * cos(radians(to_lat))
    half_chord = sqrt(
        F.pow(sin_half_dlat, 2) + cos_lat_product * F.pow(sin_half_dlon, 2)
    )
    # For antipodal points, floating-point error can push the half chord above 1, where asin is NaN.
    return 2 * EARTH_RADIUS_METRES * nanvl(asin(half_chord), pi() / 2)


def _scale_factor(decimals: int) -> float:
    if not 0 <= decimals <= 6:
        raise ValueError(f"a grid has 0 to 6 decimals, not {decimals}")
    return float(10**decimals)
