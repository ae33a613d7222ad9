"""Test raw file ingestion with synthetic inputs, some of them deliberately malformed."""

import json
from pathlib import Path

import pytest

from pitchtrace.plans import views
from pitchtrace.sources import feed, files
from pitchtrace.sources.inbox import FileInbox
from pitchtrace.workspace import stage
from tests.awkward import MALFORMED_LINES
from tests.builders import (
    build_inbox_tables,
    metadata_document,
    tracking_line,
    write_raw_files,
    write_tables,
)
from tests.compare import to_sorted_rows

FEEDS = {
    "007": [tracking_line(1), tracking_line(2, []), tracking_line(3)],
    "8": [tracking_line(1), "{cut off", "", tracking_line(2)],
    "99": [tracking_line(5)],
}
DOCUMENTS = {
    "007": metadata_document(7),
    "8": metadata_document(8, away_team_coach=None),
    "9": "{",
    "10": "",
    "99": metadata_document(99),
}


def manifest(spark, *match_ids):
    return files.build_manifest(
        spark.createDataFrame([(m,) for m in match_ids], "match_id string")
    )


@pytest.fixture
def deliveries(tmp_path):
    return write_raw_files(tmp_path, FEEDS, DOCUMENTS)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "store")


def test_malformed_lines_get_expected_rejection_reasons(spark):
    lines = spark.createDataFrame([(line,) for line in MALFORMED_LINES], "line string")
    assert (
        dict(to_sorted_rows(feed.parse_lines(lines), "line", "reason"))
        == MALFORMED_LINES
    )


def test_undeclared_fields_preserve_raw_values(spark, tmp_path):
    documents = {
        "1": metadata_document(
            1, code="EXP", Code=True, tags=[1], match_id=7, **{"it's `a`.b": {"": "é "}}
        ),
        "02": metadata_document(
            2, code="x", tags="[y]", players=[None, {"entry": 1.5, "kg": None}]
        ),
        "unlisted": metadata_document(3, code=3),
    }
    documents["1"] = documents["1"].replace('"EXP"', "1.50e1")
    folder = write_tables(tmp_path, **build_inbox_tables(["1", "02"], {}, documents))
    assert set(to_sorted_rows(views.query_undeclared_fields(spark, folder))) == {
        ("matches", "1", 0, "code", None, "1.50e1"),
        ("matches", "1", 0, "Code", None, "true"),
        ("matches", "1", 0, "match_id", 7, None),
        ("matches", "1", 0, "it's `a`.b_", None, "é "),
        ("matches", "02", 0, "code", None, "x"),
        ("matches", "02", 0, "tags", None, "[y]"),
        ("players", "02", 2, "entry", 1.5, None),
    }


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path, setting):
    lines = [tracking_line(n) if n % 7 else f"bad {n}" for n in range(1, 100)]
    inbox = FileInbox(manifest(spark), *write_raw_files(tmp_path, {"a b+c": lines}, {}))
    setting("spark.sql.files.maxPartitionBytes", "4000")
    assert inbox.raw_lines().rdd.getNumPartitions() > 3
    assert to_sorted_rows(inbox.unsound_lines(), "file_name", "line_no", "line") == [
        ("a b+c_tracking.txt", n, f"bad {n}") for n in range(7, 100, 7)
    ]


def test_write_lines_creates_visible_partitions_for_any_file_name_and_size(
    spark, tmp_path
):
    line_counts = {
        "short.txt": 20,
        "long.txt": 90,
        "../up.txt": 2,
        "_hidden.txt": 2,
        "007": 1,
        "5% +é": 1,
    }
    rows = [
        (name, n, f"línea {n}")
        for name, size in line_counts.items()
        for n in range(1, size + 1)
    ]
    lines = spark.createDataFrame(
        rows[::-1], "file_name string, line_no bigint, line string"
    )
    folder = tmp_path / "out"

    files.write_lines(lines, str(folder), order="line_no")
    actual = files.with_line_numbers(
        stage(files.read_lines(spark, str(folder)), "lines")
    )
    assert to_sorted_rows(actual, *lines.columns) == sorted(rows)
    assert (
        len(list(folder.glob("[!._]*")))
        == len(list(folder.glob("file_name=*")))
        == len(line_counts)
    )
    assert len(list(folder.glob("file_name=long.txt/part-*"))) > 1
    with pytest.raises(FileExistsError):
        files.write_lines(lines, str(folder), order="line_no")
