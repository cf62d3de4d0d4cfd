"""Strict parsing of numbers and timestamps. Invalid input yields null instead of an error."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    greatest,
    inline,
    least,
    lit,
    rint,
    struct,
    when,
)

# Spark's casts alone are too lenient: they accept "5d", "0x1p3" or a date without a time.
_NON_DECIMAL_PATTERN = "[^-+.0-9eE ]"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null.

    Spark orders NaN above infinity, so two comparisons suffice, and both push down to Parquet.
    """
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(expression: str) -> Column:
    """Return the value of a column or SQL expression, or null if it is NaN or infinite."""
    return expr(f"CASE WHEN abs({expression}) < double('inf') THEN {expression} END")


def clamp(value: Column | str, low: float, high: float) -> Column:
    """Clamp a non-null ``value`` to the range ``[low, high]``."""
    return least(greatest(value, lit(low)), lit(high))


def all_not_null(*names: str) -> Column:
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in names))


def first_null_column(*names: str) -> Column:
    """Return the name of the first column in ``names`` that is null."""
    cases = " ".join(f"WHEN {name} IS NULL THEN '{name}'" for name in names)
    return expr(f"CASE {cases} END")


def is_safe_to_cast(text: Column) -> Column:
    """Check that casting ``text`` to double can only yield its decimal value or null."""
    return ~text.rlike(_NON_DECIMAL_PATTERN)


def number_from_text(text: Column) -> Column:
    """Parse a decimal number with optional sign, fraction, exponent and surrounding spaces.

    As with JSON numbers, values too large for a double overflow to infinity.
    """
    return when(is_safe_to_cast(text), text.try_cast("double"))


def parse_bigint(text: Column) -> Column:
    """Parse an integer in the bigint range, also accepting decimal and scientific notation."""
    number = number_from_text(text)
    integer = coalesce(text.try_cast("bigint"), number.try_cast("bigint"))
    return when(number == rint(number), integer)


def parse_utc_timestamp(text: Column | str) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` as UTC, regardless of the session time zone."""
    text = as_column(text)
    return when(
        text.rlike(_TIMESTAMP_PATTERN), concat(text, lit("Z")).try_cast("timestamp")
    )


def with_columns_no_pushdown(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add new ``columns`` behind a pushdown barrier so downstream filters do not recompute them.

    Spark pushes a filter below a projection by inlining the projection's expressions, which
    re-parses the text for every field tested. Filters on a generator's output are not pushed down.
    """
    struct_col = struct(*(value.alias(name) for name, value in columns.items()))
    with_struct = df.withColumn("costly", struct_col)
    return with_struct.select("*", inline(array("costly"))).drop("costly")
