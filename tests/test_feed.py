"""Tests for the file feed, using synthetic CSV exports written to disk."""

import os
from pathlib import Path

import pytest

from kerbflow.loads.imports import import_exports
from kerbflow.sinks.tables import AppendTable, KeyedTable
from kerbflow.sources.messages import parse_messages
from kerbflow.sources.topics import FolderTopic
from kerbflow.streaming.feed import start_file_feed
from kerbflow.streaming.passes import interval_seconds
from tests.comparing import to_sorted_tuples


@pytest.fixture
def exports(tmp_path) -> Path:
    (tmp_path / "exports").mkdir()
    return tmp_path / "exports"


@pytest.fixture
def topic(tmp_path) -> FolderTopic:
    return FolderTopic(str(tmp_path / "topic"))


def write_input_file(path: Path, *speeds) -> None:
    lines = ["header", *(f"t,veh1,bus,1,2,{speed},4,5,6,7" for speed in speeds)]
    staging_path = path.with_name(".unfinished")
    staging_path.write_text("\n".join(lines) + "\n")
    os.replace(staging_path, path)


def read_topic_speeds(spark, topic: FolderTopic) -> list[float]:
    return [
        speed
        for (speed,) in to_sorted_tuples(parse_messages(topic.read(spark)), "speed_kmh")
    ]


def test_running_feed_detects_new_appended_and_replaced_files(
    spark, exports, topic, folder
):
    daily_path = exports / "daily.csv"
    other_path = exports / "other [1] 100%.csv"
    with start_file_feed(spark, str(exports), topic, folder, "1 hour") as feed:
        for path, speeds in [
            (daily_path, (1, 2)),
            (other_path, (3, "n/a")),
            (daily_path, (1, 2, 2)),
        ]:
            write_input_file(path, *speeds)
            feed.catch_up()
        assert read_topic_speeds(spark, topic) == [1, 2, 2, 3]
        # Replace both files: one keeps its size, the other is longer and has a different prefix.
        write_input_file(daily_path, 1, 2, 4)
        write_input_file(other_path, 5, 6, 7)
        feed.catch_up()
    write_input_file(daily_path, 1, 2, 4)
    restarted_feed = start_file_feed(spark, str(exports), topic, folder).wait()
    assert read_topic_speeds(spark, topic) == [1, 1, 2, 2, 2, 3, 4, 5, 6, 7]
    assert (
        len(set(to_sorted_tuples(topic.read(spark), "topic_partition", "topic_offset")))
        == 10
    )
    assert to_sorted_tuples(
        restarted_feed.read("rejected_lines"), "line_no", "field_name"
    ) == [(3, "speed_kmh")]


@pytest.mark.parametrize(
    ("mark", "end"), [("", "\n"), ("\ufeff", "\r\n")], ids=["lf", "crlf"]
)
def test_partial_line_is_deferred_until_terminated(
    spark, exports, topic, folder, mark, end
):
    lines = [
        f"{mark}header",
        "t,veh1,bus,1,2,1,4,5,6,75",
        "t,veh1,bus,1,2,2,4,5,6,75",
        "",
    ]
    content = end.join(lines).encode()
    (exports / "daily.csv").write_bytes(content[: -len(end) - 1])
    with start_file_feed(spark, str(exports), topic, folder, "1 hour") as feed:
        feed.catch_up()
        assert read_topic_speeds(spark, topic) == [1]
        (exports / "daily.csv").write_bytes(content)
        feed.catch_up()
    assert to_sorted_tuples(parse_messages(topic.read(spark)), "speed_kmh", "pos") == [
        (1, 75),
        (2, 75),
    ]


def test_unterminated_last_line_is_imported_once_file_is_idle(spark, exports, folder):
    daily_path = exports / "daily.csv"
    daily_path.write_text("header\nfirst\nlast")
    os.utime(daily_path, (daily_path.stat().st_mtime - 100,) * 2)
    for settle_seconds, expected in [(3600, ["first"]), (50, ["first", "last"])]:
        import_exports(spark, str(exports), folder, settle_seconds)
        lines_df = spark.read.parquet(folder).filter("line_no > 1")
        assert [text for (text,) in to_sorted_tuples(lines_df, "line_text")] == expected


def refuse(*arguments):
    raise OSError("no room")


def test_import_retry_does_not_duplicate_written_lines(
    spark, exports, folder, monkeypatch
):
    write_input_file(exports / "daily.csv", 1)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(KeyedTable, "write", refuse)
        import_exports(spark, str(exports), folder)
    write_input_file(exports / "daily.csv", 1, 2)
    import_exports(spark, str(exports), folder)
    assert to_sorted_tuples(
        spark.read.parquet(folder).filter("line_no > 1"), "line_no"
    ) == [(2,), (3,)]


def test_feed_retry_does_not_duplicate_published_messages(
    spark, exports, topic, folder, monkeypatch
):
    write_input_file(exports / "daily.csv", 1, "n/a")
    import_exports(spark, str(exports), f"{folder}/lines")
    with monkeypatch.context() as patch, pytest.raises(Exception, match="no room"):
        patch.setattr(AppendTable, "write", refuse)
        start_file_feed(spark, str(exports), topic, folder).wait()
    assert read_topic_speeds(spark, topic) == [1]
    feed = start_file_feed(spark, str(exports), topic, folder).wait()
    assert (
        read_topic_speeds(spark, topic) == [1]
        and feed.read("rejected_lines").count() == 1
    )


def test_interval_seconds_parses_number_and_unit():
    assert [*map(interval_seconds, ["0 seconds", "1 minute", "500 milliseconds"])] == [
        0,
        60,
        0.5,
    ]
    with pytest.raises(ValueError):
        interval_seconds("soon")
