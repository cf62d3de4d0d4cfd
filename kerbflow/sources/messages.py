"""Serialize and deserialize vehicle records as UTF-8 JSON messages."""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    from_json,
    is_valid_utf8,
    isnotnull,
    lit,
    octet_length,
    struct,
    to_json,
    transform,
    unix_seconds,
    when,
)

from kerbflow.functions.values import (
    all_not_null,
    finite_or_null,
    first_null_column,
    number_from_text,
    parse_bigint,
    with_columns_no_pushdown,
)
from kerbflow.schema import (
    MESSAGE_TYPES,
    NUMBER_FIELDS,
    RECORD_FIELDS,
    SEND_TIME_FIELD,
    TEXT_FIELDS,
)

# ``from_json`` stops after the first value and would accept ``{...} junk``. The payload is wrapped
# in an array with a trailing sentinel, which is the second element only after exactly one valid
# value. The wrapper and sentinel share a random per-process key to prevent forgery and collisions.
_SENTINEL_KEY = f"k{secrets.token_hex(8)}"
_FRAME_START = f'{{"{_SENTINEL_KEY}":['
_FRAME_END = f',{{"{_SENTINEL_KEY}":true}}]}}'
_JSON_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "refused"}


def parse_messages(
    messages: DataFrame, fields: Sequence[str] = tuple(RECORD_FIELDS)
) -> DataFrame:
    """Add the requested ``fields`` of each payload as typed columns. No rows are dropped.

    Missing, null, non-finite and malformed fields become null. ``readable`` indicates whether
    the payload is a single JSON object, and ``missing_field`` names the first of ``fields``
    that is absent or null in that object.

    Payloads are parsed with the typed schema first. Only those that fail, for example on a quoted
    number, are reparsed as strings. Fields that are not requested are skipped without conversion.
    """
    numeric_fields = [name for name in fields if name in NUMBER_FIELDS]
    payload_text = col("payload").cast("string")
    framed = concat(lit(_FRAME_START), payload_text, lit(_FRAME_END))
    numeric_strings = expr(
        f"array({', '.join(f'texts.{name}' for name in numeric_fields)})"
    )
    converted = when(isnotnull("texts"), transform(numeric_strings, number_from_text))
    parsed = (
        messages.withColumn("is_utf8", is_valid_utf8(payload_text))
        .withColumn(
            "typed",
            _parse_framed_json(framed, {name: MESSAGE_TYPES[name] for name in fields}),
        )
        .withColumn(
            "texts",
            _parse_framed_json(col("typed.refused"), dict.fromkeys(fields, "string")),
        )
        .withColumns(
            {"typed": _extract_object("typed"), "texts": _extract_object("texts")}
        )
        .withColumn("converted", converted)
    )
    is_readable = expr("typed IS NOT NULL OR texts IS NOT NULL")
    when_template = "WHEN typed.{0} IS NULL AND texts.{0} IS NULL THEN '{0}'"
    missing_field = expr(f"CASE {' '.join(map(when_template.format, fields))} END")
    values = {
        RECORD_FIELDS.get(name, name): _field_value(name, numeric_fields)
        for name in fields
    }
    new_columns = {
        "readable": is_readable,
        "missing_field": when(is_readable, missing_field),
        **values,
    }
    return with_columns_no_pushdown(parsed, new_columns).drop(
        "is_utf8", "typed", "texts", "converted"
    )


def is_complete() -> Column:
    """Check whether a parsed message has all ten record fields."""
    return all_not_null(*RECORD_FIELDS.values())


def complete_records(messages: DataFrame) -> DataFrame:
    """Return the messages with a complete record, replacing the payload with its parsed fields."""
    records = parse_messages(messages).filter(is_complete())
    return records.drop("payload", "readable", "missing_field")


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that ``complete_records`` drops, with the first applicable reason."""
    payload_bytes = octet_length("payload").cast("bigint")
    invalid_field = first_null_column(*NUMBER_FIELDS)
    reason = (
        when(payload_bytes.isNull() | (payload_bytes == 0), "empty")
        .when(~col("readable"), "not_object")
        .when(col("missing_field").isNotNull(), "missing_field")
        .otherwise("bad_number")
    )
    rejected = parse_messages(messages).filter(~is_complete())
    return rejected.select(
        *messages.columns,
        reason.alias("reason"),
        when(col("readable"), coalesce("missing_field", invalid_field)).alias(
            "field_name"
        ),
        payload_bytes.alias("payload_bytes"),
    )


def encode_record(send_time: Column) -> Column:
    """Serialize a row's ten record fields and the send time (epoch seconds) as a JSON payload."""
    fields = [col(column).alias(name) for name, column in RECORD_FIELDS.items()]
    send_seconds = unix_seconds(send_time).alias(SEND_TIME_FIELD)
    return to_json(struct(*fields, send_seconds)).cast("binary")


def _parse_framed_json(framed: Column, field_types: dict[str, str]) -> Column:
    """Parse a framed payload, keeping the raw text in ``refused`` if it does not fit the schema."""
    fields_ddl = ", ".join(
        f"`{name}` {data_type}" for name, data_type in field_types.items()
    )
    schema = f"{_SENTINEL_KEY} array<struct<{fields_ddl}, {_SENTINEL_KEY} boolean>>, refused string"
    return from_json(framed, schema, _JSON_OPTIONS)


def _extract_object(column: str) -> Column:
    frame = f"{column}.{_SENTINEL_KEY}"
    is_valid = f"{column}.refused IS NULL AND size({frame}) = 2 AND get({frame}, 1).{_SENTINEL_KEY}"
    return expr(f"CASE WHEN is_utf8 AND {is_valid} THEN get({frame}, 0) END")


def _field_value(name: str, numeric_fields: list[str]) -> Column:
    typed_field = f"typed.{name}"
    text_field = f"texts.{name}"
    if name in TEXT_FIELDS:
        return coalesce(typed_field, text_field)
    if name == SEND_TIME_FIELD:
        return coalesce(typed_field, parse_bigint(col(text_field)))
    return finite_or_null(
        f"coalesce({typed_field}, converted[{numeric_fields.index(name)}])"
    )
