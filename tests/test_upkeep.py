"""Test what the maintenance jobs write to disk, beyond the reports they return."""

import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pitchtrace.plans import cleaning, dimensions
from pitchtrace.sources.store import Store
from tests.builders import detection_row, write_tables
from tests.compare import to_sorted_rows


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def test_deduplication_keeps_whole_row_with_most_frequent_spelling_per_id(
    spark, tmp_path, output
):
    versions = [("Old Ground", 100), ("Arena", 900), ("Arena ", 900), (None, 5)]
    stadiums = [
        {"id": 1, "name": name, "capacity": capacity} for name, capacity in versions
    ]
    dimensions.deduplicate_dimensions(
        spark, write_tables(tmp_path, stadiums=stadiums), output
    )
    [(name, capacity)] = to_sorted_rows(
        Store(spark, output).read("stadiums"), "name", "capacity"
    )
    assert (name.strip(), capacity) == ("Arena", 900)


def test_gap_filling_is_idempotent(spark, tmp_path, output):
    rows = [detection_row(frame, 1, frame, 0) for frame in (0, 10, 21)]
    filled_df = cleaning.fill_short_gaps(
        spark, write_tables(tmp_path, trackable_object=rows), output
    )
    positions = to_sorted_rows(filled_df, "frame", "x")
    assert positions == [(frame, frame) for frame in (*range(11), 21)]

    rows = [detection_row(frame, 1, x, 0) for frame, x in positions]
    rerun_df = cleaning.fill_short_gaps(
        spark, write_tables(tmp_path / "again", trackable_object=rows)
    )
    assert rerun_df.filter("filled").isEmpty()


@pytest.mark.parametrize(
    "job",
    [
        dimensions.deduplicate_dimensions,
    ],
)
def test_job_refuses_to_overwrite_its_input(spark, tmp_path, job):
    folder = write_tables(tmp_path)
    with pytest.raises(ValueError, match="would overwrite"):
        job(spark, folder, output=f"{Path(folder).as_uri()}/")
