"""End-to-end CLI tests, from synthetic input files to reports."""

import pytest

from pitchtrace.cli import main
from pitchtrace.sources.store import Store
from tests.builders import metadata_document, tracking_line, write_raw_files
from tests.compare import to_sorted_rows

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def deliveries(tmp_path):
    feeds = {
        "1": [tracking_line(1), tracking_line(2, [(0, 0), (6, 8)])],
        "2": ["{cut off"],
    }
    return write_raw_files(
        tmp_path, feeds, {"1": metadata_document(1), "2": metadata_document(2)}
    )


def test_load_run_and_sql_commands_produce_reports(spark, deliveries, tmp_path, capsys):
    store = str(tmp_path / "store")
    report = str(tmp_path / "report")
    main(["load", *deliveries, store])
    main(["run", "highest_spread_two_minutes", store, "--save", report])
    main(["sql", store, "SELECT count(*) || ' matches' FROM matches"])
    assert to_sorted_rows(spark.read.parquet(report)) == [
        ("1", 0, 15, 1, 2, "00:00:01.50", "00:02:01.50")
    ]
    assert "2 matches" in capsys.readouterr().out


def test_manifest_matches_are_fully_loaded_or_rejected(spark, deliveries, tmp_path):
    manifest = tmp_path / "manifest.csv"
    store = tmp_path / "store"
    report = tmp_path / "report"
    rows = (
        f"{match_id},{match_id}_metadata.json,{match_id}_tracking.txt\n"
        for match_id in "12"
    )
    manifest.write_text("match_id,metadata_file,tracking_file\n" + "".join(rows))
    options = ["--whole-matches", f"--manifest={manifest}", f"--save={report}"]
    main(["load", *deliveries, str(store), *options])
    assert to_sorted_rows(spark.read.parquet(str(report))) == [
        ("1", "loaded", 2, 4, 2, None),
        ("2", "rejected", 0, 0, 0, 1),
    ]


def test_replace_overwrites_stored_match(spark, deliveries, tmp_path):
    store = str(tmp_path / "store")
    main(["load", *deliveries, store, "--by-match"])
    redelivery_dir, _ = write_raw_files(
        tmp_path / "again", {"1": [tracking_line(9)]}, {}
    )
    main(["replace", redelivery_dir, store])
    assert to_sorted_rows(Store(spark, store).timeframe, "match_id", "frame") == [
        ("1", 9)
    ]


def test_failed_strict_load_exits_with_invalid_file_name(deliveries, tmp_path):
    with pytest.raises(SystemExit, match="2_tracking.txt"):
        main(
            [
                "load",
                *deliveries,
                str(tmp_path / "store"),
                "--strict",
                "--matches",
                "1",
                "2",
            ]
        )


def test_list_prints_job_descriptions(capsys):
    main(["list"])
    assert (
        "most_intense_five_minutes      Find the five minutes"
        in capsys.readouterr().out
    )
