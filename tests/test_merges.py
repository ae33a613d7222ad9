"""Check that store merges are idempotent and interrupted loads can resume."""

from pathlib import Path

import pytest

from pitchtrace.plans import redelivery
from pitchtrace.plans.strict_load import STEPS_PER_WAVE, StrictLoad
from pitchtrace.sources import batch_tables
from pitchtrace.sources.inbox import TableInbox
from pitchtrace.sources.store import LINE_QUARANTINE, Store
from tests.builders import (
    AWAY,
    HOME,
    build_inbox_tables,
    detection_row,
    metadata_document,
    frame_row,
    match_row,
    player_row,
    tracking_line,
    write_tables,
)
from tests.compare import to_sorted_rows, run_duckdb


@pytest.fixture
def folder(tmp_path):
    feeds = {
        "1": [tracking_line(5, [])],
        "3": [tracking_line(1), tracking_line(1, period=2)],
    }
    return write_tables(
        tmp_path / "source",
        trackable_object=[
            detection_row(5, 1, 1, 1),
            detection_row(5, 1, 2, 2, match_id="02"),
        ],
        timeframe=[
            frame_row(4),
            frame_row(5),
            frame_row(5),
            frame_row(5, match_id="02"),
        ],
        players=[player_row(1, HOME), player_row(2, HOME), player_row(3, AWAY)],
        match_info=[match_row(home_team_name="Old name", away_team_id=None)],
        **build_inbox_tables(feeds, feeds, {"1": metadata_document(1)}),
    )


@pytest.fixture
def target(spark, tmp_path):
    return Store(spark, str(tmp_path / "target"))


def read_parquet_rows(store, table, *columns):
    """Read a table's Parquet files with DuckDB to get the rows an external reader would see."""
    scan_sql = (
        f"read_parquet('{store.path(table)}/*/*.parquet', hive_types_autocast = false)"
    )
    return to_sorted_rows(
        run_duckdb(f"FROM {scan_sql}", Path(store.folder, "no tables")), *columns
    )


def build_inbox(spark, folder, feeds):
    return TableInbox.open(
        spark, write_tables(folder, **build_inbox_tables(feeds, feeds, {}))
    )


def test_totals_refresh_drops_replaced_match_data_and_is_idempotent(
    spark, target, tmp_path
):
    step_sizes = {("1", 1): 1.0, ("1", 2): 0.75, ("2", 1): 0.25}
    existing_rows = [
        detection_row(f, obj_id, f * step, 0, match_id=m)
        for (m, obj_id), step in step_sizes.items()
        for f in (0, 1)
    ]
    feeds = {"1": [tracking_line(frame, [(frame / 2, 0)]) for frame in (0, 1)]}
    folder = write_tables(
        tmp_path / "source",
        trackable_object=existing_rows,
        **build_inbox_tables(feeds, feeds, {}),
    )
    report = redelivery.refresh_player_totals(spark, folder, target.folder)
    assert to_sorted_rows(report) == [
        (1, 2, 0.75, 0.5, 1.25, 1),
        (2, 0, 0, None, 0.75, 0.75),
    ]

    aggregates = redelivery.PlayerTotals(target)
    before = to_sorted_rows(aggregates.totals.read()), to_sorted_rows(
        aggregates.by_match.read()
    )
    aggregates.apply(TableInbox.open(spark, folder))
    assert (
        to_sorted_rows(aggregates.totals.read()),
        to_sorted_rows(aggregates.by_match.read()),
    ) == before


def test_totals_and_quarantine_handle_dirty_data(spark, target, tmp_path):
    # The input includes null match and object ids, duplicate rows and malformed lines.
    keys = [(None, 1), ("1", 1), ("1", 2), ("1", None), ("2", 3)]
    existing_rows = [
        detection_row(f, obj_id, f, 0, match_id=m)
        for m, obj_id in keys
        for f in (0, 1, 1)
    ]
    feeds = {"1": [tracking_line(0, []), "bad 1"], "2": ["bad 2"]}
    folder = write_tables(
        tmp_path / "source",
        trackable_object=existing_rows,
        **build_inbox_tables(feeds, feeds, {}),
    )
    report = redelivery.refresh_player_totals(spark, folder, target.folder)
    assert to_sorted_rows(report) == [
        (1, 0, 1, 1, 2, 1),
        (2, 0, 0, None, 1, 1),
        (3, 1, 1, 1, 1, 1),
    ]
    aggregates = redelivery.PlayerTotals(target)
    assert to_sorted_rows(aggregates.totals.changes(1), "trackable_object") == [
        (1,),
        (2,),
    ]
    assert read_parquet_rows(target, LINE_QUARANTINE, "line_no", "line") == [
        (1, "bad 2"),
        (2, "bad 1"),
    ]

    aggregates.apply(
        build_inbox(spark, tmp_path / "again", {"1": [tracking_line(0, [])]})
    )
    assert read_parquet_rows(target, LINE_QUARANTINE, "line_no", "line") == [
        (1, "bad 2")
    ]


def test_redelivery_is_compared_per_object(spark, tmp_path):
    feeds = {
        "1": [tracking_line(1), tracking_line(2, [(0, 0)])],
        "3": [tracking_line(1)],
    }
    existing_rows = [
        detection_row(0, 1, 0, 0),
        detection_row(1, 1, 3, 4),
        detection_row(2, 1, 0, 1),
        detection_row(2, 1, 9, 9),
    ]
    folder = write_tables(
        tmp_path, trackable_object=existing_rows, **build_inbox_tables(feeds, feeds, {})
    )
    assert to_sorted_rows(redelivery.compare_redelivered_matches(spark, folder)) == [
        ("1", 1, 2, 1, 0, 3, 5),
        ("1", 2, 0, 0, 1, None, None),
    ]


def test_replace_matches_requires_table_partitioned_by_match(spark, folder, target):
    frames = target.write("timeframe", Store(spark, folder).timeframe)
    with pytest.raises(ValueError, match="by match"):
        target.replace_matches("timeframe", frames)


@pytest.mark.parametrize("steps", [1, STEPS_PER_WAVE, STEPS_PER_WAVE + 2])
def test_interrupted_strict_load_resumes_to_same_result(spark, tmp_path, target, steps):
    match_ids = [str(match_id) for match_id in range(1, 9)]
    feeds = {match_id: [tracking_line(1)] for match_id in match_ids} | {
        "7": [tracking_line(1), "{"]
    }
    documents = {
        match_id: metadata_document(int(match_id)) for match_id in match_ids
    } | {"8": metadata_document(1)}
    inbox = TableInbox.open(
        spark, write_tables(tmp_path, **build_inbox_tables(match_ids, feeds, documents))
    )

    load = StrictLoad(target)
    load.run(inbox, waves=2, max_steps=steps)
    loaded = to_sorted_rows(load.ledger.read().filter("status = 'loaded'"), "match_id")
    assert (
        to_sorted_rows(target.timeframe, "match_id")
        == to_sorted_rows(target.matches, "match_id")
        == loaded
    )
    assert bool(loaded) == (steps >= STEPS_PER_WAVE)

    StrictLoad(target).run(inbox, max_steps=0)
    assert read_parquet_rows(target, "timeframe", "match_id") == loaded

    StrictLoad(target).run(inbox, waves=1)
    assert to_sorted_rows(load.report()) == [
        *((match_id, "loaded", 1, 2, 2, None) for match_id in match_ids[:6]),
        ("7", "rejected", 0, 0, 0, 2),
        ("8", "rejected", 0, 0, 0, None),
    ]
    assert (target.detections.count(), target.read("teams").count()) == (12, 12)


def test_keyed_table_handles_retries_deletes_and_snapshots(spark, target, monkeypatch):
    monkeypatch.setattr(batch_tables, "SNAPSHOT_EVERY", 2)
    table = batch_tables.KeyedTable(target, "counts", "key int, value int", ["key"])

    def upsert(batch_id, values_sql):
        changes = spark.sql(f"SELECT * FROM VALUES {values_sql} AS changes(key, value)")
        table.upsert(changes, batch_id, deleted=changes["value"] == 0)

    upsert(0, "(1, 10), (2, 20), (3, 30)")
    upsert(1, "(1, 99), (9, 99)")
    upsert(1, "(2, 0)")
    upsert(2, "(3, 31)")
    upsert(3, "(4, 40)")
    assert to_sorted_rows(table.read()) == [(1, 10), (3, 31), (4, 40)]
    assert to_sorted_rows(table.read(before=2)) == [(1, 10), (3, 30)]

    upsert(4, "(1, 0)")
    upsert(5, "(5, 50)")
    assert to_sorted_rows(table.read()) == [(3, 31), (4, 40), (5, 50)]
    assert to_sorted_rows(table.changes(4), "key") == [(1,), (4,)]
    key_lookup = table.read(touched_by=spark.sql("SELECT 3 AS key"))
    assert to_sorted_rows(key_lookup) == [(3, 31)]
    scanned_partitions = sorted(
        path.split("counts.parquet/")[1].split("/")[0]
        for path in key_lookup.inputFiles()
    )
    assert scanned_partitions == ["batch=2", "batch=5"]
