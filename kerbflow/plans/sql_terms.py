"""SQL fragments shared by the ``*_SQL`` reference statements defined alongside the queries.

Those statements define each query's expected output in plain DuckDB SQL and are not designed to
scale. The library never runs them; the tests compare each query with its reference statement.
"""

NUMBERS = (
    "latitude",
    "longitude",
    "speed_kmh",
    "acceleration",
    "distance",
    "odometer",
    "pos",
)
NUMBER_COLUMNS = ", ".join(NUMBERS)
HAS_ALL_NUMBERS = " AND ".join(f"{name} IS NOT NULL" for name in NUMBERS)
COMPLETE = (
    f"time_text IS NOT NULL AND vehicle_id IS NOT NULL AND vehicle_type IS NOT NULL "
    f"AND {HAS_ALL_NUMBERS}"
)

HAS_POSITION = "isfinite(latitude) AND isfinite(longitude)"
VALID_COORDINATES = "abs(latitude) <= 90 AND abs(longitude) <= 180"
HAS_SPEED = "isfinite(speed_kmh)"
HAS_VEHICLE = "vehicle_id IS NOT NULL"
WITHIN_CEILING = "isfinite(speed_kmh) AND speed_kmh <= 120"
PLAUSIBLE_SPEED = "isfinite(speed_kmh) AND speed_kmh BETWEEN 0 AND 120"
IN_HUB = (
    f"{HAS_POSITION} AND latitude > 39.7507 AND latitude < 39.7545 "
    "AND longitude > -104.9733 AND longitude < -104.9685"
)
BEFORE_CUTOFF = "ingest_time < TIMESTAMPTZ '2025-03-05 00:00:00+00'"


def start(seconds, time_col: str = "ingest_time") -> str:
    return f"to_timestamp(floor(epoch({time_col}) / {seconds}) * {seconds})"


def end(seconds, time_col: str = "ingest_time") -> str:
    return f"to_timestamp((floor(epoch({time_col}) / {seconds}) + 1) * {seconds})"


def window(seconds, time_col: str = "ingest_time") -> str:
    return f"{start(seconds, time_col)} AS window_start, {end(seconds, time_col)} AS window_end"


def elapsed_seconds(start_time: str, end_time: str) -> str:
    return f"((epoch_us({end_time}) - epoch_us({start_time})) / 1e6)"


def round_fine(value: str, decimals: int = 3) -> str:
    return f"round(TRY_CAST(({value})::VARCHAR AS DECIMAL(38, 20)), {decimals})::VARCHAR::DOUBLE"


def round_coarse(value: str) -> str:
    return f"floor({value} * 100 + 0.5) / 100"


def distance_metres(from_lat: str, from_lon: str, to_lat: str, to_lon: str) -> str:
    lat_term = f"pow(sin(radians({to_lat} - {from_lat}) / 2), 2)"
    lon_term = f"pow(sin(radians({to_lon} - {from_lon}) / 2), 2)"
    haversine = (
        f"{lat_term} + cos(radians({from_lat})) * cos(radians({to_lat})) * {lon_term}"
    )
    return f"2 * 6371000 * asin(sqrt(least({haversine}, 1)))"


def is_neighbour(other_lat: str, other_lon: str) -> str:
    """Build a predicate that checks whether a coarse grid cell is adjacent to the row's cell."""
    return f"round(100 * greatest(abs({other_lat} - latitude), abs({other_lon} - longitude))) = 1"


def speed_aggregates(condition: str = "true") -> str:
    return ", ".join(
        f"{agg_func}(speed_kmh) FILTER ({condition}) AS {agg_func}_speed"
        for agg_func in ("min", "max", "mean", "count")
    )


def top_n_per_group(query: str, partition_by: str, order_by: str, n: int) -> str:
    return f"""
    SELECT *, row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by})::INTEGER AS place
    FROM ({query}) QUALIFY place <= {n}"""


def parse_timestamp(text: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
    parsed = f"to_timestamp(epoch(try_strptime({text}, '%Y-%m-%d %H:%M:%S')))"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN {parsed} END"


def parse_number(text: str) -> str:
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    number = f"TRY_CAST(trim({text}) AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND isfinite({number}) THEN {number} END"


def first_null_name(named_exprs: dict[str, str]) -> str:
    """Build a CASE expression that returns the name of the first null in ``named_exprs``."""
    cases = " ".join(
        f"WHEN ({expr}) IS NULL THEN '{name}'" for name, expr in named_exprs.items()
    )
    return f"CASE {cases} END"


def track_points(condition: str) -> str:
    """Build a subquery of readings matching ``condition``, deduplicated by vehicle and event time."""
    return f"""(
    SELECT * FROM vehicle_readings
    WHERE {HAS_VEHICLE} AND event_time IS NOT NULL AND {condition}
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, event_time ORDER BY reading_id DESC) = 1)"""


FINE_LOCATION = (
    f"{round_fine('latitude')} AS latitude, {round_fine('longitude')} AS longitude"
)
COARSE_LOCATION = (
    f"{round_coarse('latitude')} AS latitude, {round_coarse('longitude')} AS longitude"
)
FIRST_BAD_NUMBER = first_null_name({name: name for name in NUMBERS})
TRACK_WINDOW = "(PARTITION BY vehicle_id ORDER BY event_time)"
GAP_SECONDS = elapsed_seconds(f"lag(event_time) OVER {TRACK_WINDOW}", "event_time")
FREQUENCY_ORDER = "freq DESC, window_start, latitude, longitude"

# Explode each reading into the 30-second sliding windows (10-second slide) that contain it.
SLIDING_READINGS = f"""(
    SELECT *, to_timestamp(opening) AS window_start, to_timestamp(opening + 30) AS window_end
    FROM (SELECT *, epoch({start(10)}) - unnest([0, 10, 20]) AS opening FROM vehicle_readings))"""

_JSON_NUMBERS = ", ".join(
    parse_number(f"(body ->> '{name}')") + f" AS {name}" for name in NUMBERS
)

PARSED_MESSAGES = f"""(
    SELECT *, body IS NOT NULL AS readable, body ->> 'timestamp' AS time_text,
           body ->> 'id' AS vehicle_id, body ->> 'type' AS vehicle_type, {_JSON_NUMBERS}
    FROM (SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS body
          FROM (SELECT *, try(decode(payload)) AS text FROM vehicle_messages)))"""

_CSV_NUMBERS = ", ".join(
    parse_number(f"fields[{position}]") + f" AS {name}"
    for position, name in enumerate(NUMBERS, 4)
)

PARSED_LINES = f"""(
    SELECT *, fields[1] AS time_text, {parse_timestamp("fields[1]")} AS event_time,
           fields[2] AS vehicle_id, fields[3] AS vehicle_type, {_CSV_NUMBERS}
    FROM (SELECT *, [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
                     FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)
                    ] AS fields
          FROM vehicle_csv_lines))"""

DATED_EXPORTS = f"""(
    SELECT * FROM {PARSED_LINES} WHERE line_no <> 1 AND event_time IS NOT NULL AND {HAS_ALL_NUMBERS})"""
