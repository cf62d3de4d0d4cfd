"""End-to-end CLI tests, from CSV input to printed results, using a synthetic export."""

import inspect
import shutil
from pathlib import Path

import pytest

from kerbflow.cli import main
from kerbflow.commands import LOADS, STREAMS
from kerbflow.plans import ingest, locations, tracks
from kerbflow.plans.catalogue import QUERIES
from kerbflow.plans.city import HUB_BOUNDS
from kerbflow.sources.tables import table_path
from kerbflow.sources.topics import FolderTopic
from kerbflow.streaming.monitors import area_results, read_results
from tests.comparing import assert_same_rows, run_duckdb_query, to_sorted_tuples

SAMPLE_CSV = """\
timestamp,id,type,latitude,longitude,speed_kmh,acceleration,distance,odometer,pos
2025-03-05 00:00:01,veh1,bus,39.752,-104.97,20,0,0,0,0
2025-03-05 00:00:02,veh1,bus,39.752,-104.97,n/a,0,0,0,0
2025-03-05 00:00:03,veh1,bus,39.752,-104.97,40,0,0,0,0
"""
BOX_ARGS = ["--box", "39.75", "39.76", "-105", "-104.9"]


def test_csv_to_area_and_vehicle_monitors_end_to_end(spark, tmp_path, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args], spark)
        return capsys.readouterr().out

    (tmp_path / "export.csv").write_text(SAMPLE_CSV)
    lines_args = ["--lines", tmp_path / "lines"]
    topic_args = ["--topic-folder", tmp_path / "topic"]
    for _ in range(2):
        run_cli("import-csv", tmp_path / "export.csv", *lines_args)
        run_cli("feed", *lines_args, *topic_args, "--folder", tmp_path / "feed")
    rejected_df = spark.read.parquet(str(tmp_path / "feed" / "rejected_lines"))
    assert to_sorted_tuples(rejected_df, "line_no", "reason", "field_name") == [
        (3, "bad_number", "speed_kmh")
    ]

    output = run_cli(
        "area-monitor", *BOX_ARGS, *topic_args, "--folder", tmp_path / "area", "--print"
    )
    assert "statistics, batch 0" in output and "top_locations, batch 0" in output
    statistics_df = read_results(spark, area_results(), str(tmp_path / "area"))[
        "statistics"
    ]
    assert to_sorted_tuples(statistics_df, "mean_speed", "count_speed") == [(30.0, 2)]

    assert run_cli("vehicle-monitor", *topic_args, "--folder", tmp_path / "fleet") == ""
    assert "[(39.75 -104.97,2)]" in run_cli(
        "show", "vehicle-monitor", "--folder", tmp_path / "fleet"
    )


def test_feed_publishes_only_appended_lines(spark, tmp_path, folder):
    export_path = tmp_path / "export.csv"
    topic_dir = str(tmp_path / "topic")
    for text in (SAMPLE_CSV, SAMPLE_CSV + SAMPLE_CSV.splitlines()[1]):
        export_path.write_text(text)
        main(
            [
                "feed",
                "--csv",
                str(export_path),
                "--topic-folder",
                topic_dir,
                "--folder",
                folder,
            ],
            spark,
        )
    assert to_sorted_tuples(FolderTopic(topic_dir).read(spark), "topic_offset") == [
        (2,),
        (4,),
        (5,),
    ]


@pytest.mark.parametrize(
    "words",
    [
        ["area-monitor"],
        ["area-monitor", "--box", "1", "2", "3"],
        ["area-monitor", "--box", "2", "1", "3", "4"],
        ["area-monitor", *BOX_ARGS, "--closed-windows-only"],
        ["area-monitor", *BOX_ARGS, "--lateness", "-1"],
        ["vehicle-monitor", "--box", "1", "2", "3", "east"],
    ],
)
def test_invalid_arguments_exit_with_usage_error(words, tmp_path):
    with pytest.raises(SystemExit) as exc_info:
        main(
            [*words, "--topic-folder", str(tmp_path), "--folder", str(tmp_path / "job")]
        )
    assert exc_info.value.code == 2 and not list(tmp_path.iterdir())


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)


def test_query_writes_results_to_output_folder(spark, city_data, folder):
    main(
        ["query", "location_frequency", "--data", city_data, "--output", folder], spark
    )
    assert_same_rows(
        spark.read.parquet(folder),
        run_duckdb_query(locations.LOCATION_COUNTS_SQL, city_data),
    )


def test_job_signatures_accept_cli_arguments():
    for jobs, common_params in ((STREAMS, ["folder", "interval"]), (LOADS, ["folder"])):
        for job in jobs.values():
            job_params = [*common_params, job.needs] if job.needs else common_params
            inspect.signature(job.run).bind("rows", **dict.fromkeys(job_params))


def test_readings_stream_resumes_from_checkpoint(spark, awkward_data, tmp_path, folder):
    input_dir = tmp_path / "readings"
    input_dir.mkdir()
    args = [
        "stream",
        "visits",
        "--box",
        *map(str, HUB_BOUNDS),
        "--input",
        str(input_dir),
    ]
    first_file, *remaining_files = Path(
        table_path(awkward_data, "vehicle_readings")
    ).iterdir()
    for run_index, files in enumerate([[first_file], remaining_files]):
        for file in files:
            shutil.copy(file, input_dir)
        main([*args, "--folder", folder, "--output", f"{tmp_path}/{run_index}"], spark)
    visits_df = spark.read.parquet(f"{tmp_path}/1/runs")
    assert_same_rows(visits_df, run_duckdb_query(tracks.VISITS_SQL, awkward_data))
    with pytest.raises(ValueError, match="set up differently"):
        main(["stream", "stops", "--input", str(input_dir), "--folder", folder], spark)


def test_reading_and_export_loads_merge_into_same_archive(
    spark, awkward_data, tmp_path, folder
):
    for job, table in [
        ("readings", "vehicle_readings"),
        ("exports", "vehicle_csv_lines"),
    ]:
        args = ["load", f"archive-{job}", "--input", table_path(awkward_data, table)]
        main([*args, "--folder", folder, "--output", f"{tmp_path}/{job}"], spark)
    archive_df = spark.read.parquet(f"{tmp_path}/exports/archive")
    assert_same_rows(
        archive_df, run_duckdb_query(ingest.MERGED_ARCHIVE_SQL, awkward_data)
    )


def test_load_rejects_inverted_bounding_box(tmp_path):
    args = ["load", "extract", "--box", "2", "1", "3", "4", "--input", str(tmp_path)]
    with pytest.raises(SystemExit, match="2"):
        main([*args, "--folder", str(tmp_path / "job")])
