"""Schemas for the vehicle record and the input tables."""

# The record's ten fields in CSV column order, mapped from message field name to column name.
TEXT_FIELDS = {"timestamp": "time_text", "id": "vehicle_id", "type": "vehicle_type"}
NUMBER_FIELDS = (
    "latitude",
    "longitude",
    "speed_kmh",
    "acceleration",
    "distance",
    "odometer",
    "pos",
)
RECORD_FIELDS = {**TEXT_FIELDS, **{name: name for name in NUMBER_FIELDS}}

# The message field that holds the feed's send time, in epoch seconds.
SEND_TIME_FIELD = "ts"

# The declared schema of a message's JSON payload.
MESSAGE_TYPES = {
    **dict.fromkeys(TEXT_FIELDS, "string"),
    **dict.fromkeys(NUMBER_FIELDS, "double"),
    SEND_TIME_FIELD: "bigint",
}

LOCATION = ("latitude", "longitude")
PREVIOUS_LOCATION = ("previous_latitude", "previous_longitude")
MESSAGE_KEY = ("topic_partition", "topic_offset")

NUMBERS = ", ".join(f"{name} double" for name in NUMBER_FIELDS)
TYPED_RECORD = (
    f"event_time timestamp, vehicle_id string, vehicle_type string, {NUMBERS}"
)
ENVELOPE = "topic_partition bigint, topic_offset bigint, ingest_time timestamp"
WINDOW = "window_start timestamp, window_end timestamp"

MESSAGES = f"{ENVELOPE}, payload binary"
EXPORT_LINES = "file_id bigint, line_no bigint, line_text string"
READINGS = f"reading_id bigint, ingest_time timestamp, {TYPED_RECORD}"
BOXES = (
    "box_id bigint, box_name string, "
    "lat_min double, lat_max double, lon_min double, lon_max double"
)
