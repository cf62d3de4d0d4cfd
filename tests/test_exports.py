"""Tests for reading and parsing CSV exports. The malformed lines are synthetic."""

import csv
import gzip

from hypothesis import given, settings
from hypothesis import strategies as st

from kerbflow.schema import EXPORT_LINES
from kerbflow.sources.exports import (
    parse_lines,
    read_export_files,
    rejected_lines,
    filter_valid_lines,
)
from kerbflow.sources.tables import read_export_lines
from tests.building import make_csv_lines, make_dataframe
from tests.comparing import to_records, to_sorted_tuples


def parse_csv_texts(spark, *texts):
    lines_df = make_dataframe(spark, make_csv_lines(1, *texts)[1:], EXPORT_LINES)
    return sorted(to_records(parse_lines(lines_df)), key=lambda row: row["line_no"])


def test_distinguishes_empty_fields_from_missing_fields(spark):
    empty_row, quoted_row, short_row = parse_csv_texts(spark, "t,,", 't,"",""', "t")
    assert (
        empty_row["vehicle_id"],
        empty_row["vehicle_type"],
        empty_row["field_count"],
    ) == ("", "", 3)
    assert (
        quoted_row["vehicle_id"],
        quoted_row["vehicle_type"],
        quoted_row["field_count"],
    ) == ("", "", 3)
    assert (
        short_row["vehicle_id"],
        short_row["vehicle_type"],
        short_row["field_count"],
    ) == (None, None, 1)


def test_parses_long_fields_and_ignores_extra_fields(spark):
    long_type = 'a"b,' * 50_000
    quoted_type = '"' + long_type.replace('"', '""') + '"'
    long_field_row, extra_fields_row = parse_csv_texts(
        spark,
        f"t,id,{quoted_type},1,2,3,4,5,6,7",
        "t,id,bus,1,2,3,4,5,6,7" + ",x" * 50_000,
    )
    assert (long_field_row["vehicle_type"], long_field_row["pos"]) == (long_type, 7.0)
    assert (extra_fields_row["pos"], extra_fields_row["field_count"]) == (7.0, 10)


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(st.text('a, "\\é', min_size=1, max_size=12), min_size=100, max_size=200)
)
def test_field_splitting_matches_python_csv_module(spark, texts):
    for text, row in zip(texts, parse_csv_texts(spark, *texts)):
        expected = [*next(csv.reader([text])), None, None][:3]
        assert [
            row["time_text"],
            row["vehicle_id"],
            row["vehicle_type"],
        ] == expected, text


def test_header_valid_and_rejected_counts_sum_to_total(spark, any_data):
    lines_df = read_export_lines(spark, any_data)
    subset_dfs = [
        lines_df.filter("line_no = 1"),
        filter_valid_lines(lines_df),
        rejected_lines(lines_df),
    ]
    assert sum(df.count() for df in subset_dfs) == lines_df.count()


def test_rejects_malformed_and_non_finite_numbers(spark):
    invalid_speeds = ["", "-", ".", "1-2", "--1", "1.2.3", "9" * 400]
    texts = [
        f"t,id,bus,1,2,{speed},4,5,6,7"
        for speed in [*invalid_speeds, "-.5", "05.", "9" * 30]
    ]
    lines_df = make_dataframe(spark, make_csv_lines(1, *texts), EXPORT_LINES)
    assert to_sorted_tuples(filter_valid_lines(lines_df), "speed_kmh") == [
        (-0.5,),
        (5.0,),
        (1e30,),
    ]
    assert to_sorted_tuples(rejected_lines(lines_df), "field_name") == [
        ("speed_kmh",)
    ] * len(invalid_speeds)


def test_lines_are_numbered_per_file_across_splits(spark, tmp_path, with_settings):
    contents = {
        "large.csv": [
            f"large {number}" if number % 50 else "" for number in range(1, 3001)
        ],
        "small file.csv": ["small 1", "small 2"],
    }
    for filename, lines in contents.items():
        (tmp_path / filename).write_bytes(
            "".join(f"{line}\r\n" for line in lines).encode()
        )
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"packed 1\npacked 2"))
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": 2000,
        "spark.sql.files.openCostInBytes": 1,
    }
    with with_settings(small_split_conf):
        lines = read_export_files(spark, str(tmp_path))
        assert lines.rdd.getNumPartitions() > 10
        lines_by_file = {}
        for file_id, line_no, text in to_sorted_tuples(lines):
            lines_by_file.setdefault(file_id, []).append((line_no, text))
    expected = [*contents.values(), ["packed 1", "packed 2"]]
    assert sorted(lines_by_file.values()) == sorted(
        list(enumerate(lines, 1)) for lines in expected
    )
