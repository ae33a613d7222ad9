"""Test that streaming jobs produce the same result regardless of input order or failures."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from pitchtrace.sources.batch_tables import BatchTable
from pitchtrace.sources.store import Store
from pitchtrace.streaming import deliveries, deliveries_sql, positions, positions_sql
from pitchtrace.streaming.replay import replay
from tests.builders import detection_row, write_tables
from tests.compare import assert_rows_equal, to_sorted_rows, run_duckdb

# Maps each job to its source tables and the SQL for its expected final result.
JOBS = {
    deliveries.TrackingIngest: (
        ["tracking_lines"],
        deliveries_sql.STREAM_TRACKING_INGEST,
    ),
    deliveries.CurrentStadiums: (
        ["metadata_files"],
        deliveries_sql.STREAM_METADATA_UPSERT,
    ),
    deliveries.FeedDelays: (["tracking_lines"], deliveries_sql.STREAM_LATE_FRAMES),
    deliveries.WindowSpreads: (["tracking_lines"], deliveries_sql.STREAM_WINDOW_SPREAD),
    positions.PlayerIntensity: (
        ["trackable_object"],
        positions_sql.STREAM_PLAYER_INTENSITY,
    ),
    positions.VisibilitySessions: (
        ["trackable_object"],
        positions_sql.STREAM_VISIBILITY_SESSIONS,
    ),
    positions.BallTerritory: (
        ["trackable_object", "timeframe"],
        positions_sql.STREAM_BALL_TERRITORY,
    ),
}


@pytest.mark.parametrize("kind", JOBS)
def test_out_of_order_input_and_crash_recovery_do_not_change_result(
    spark, awkward, tmp_path, monkeypatch, kind
):
    source = Store(spark, awkward)
    sink = Store(spark, str(tmp_path))
    table_names, expected_sql = JOBS[kind]
    needs_manifest = kind in (deliveries.TrackingIngest, deliveries.WindowSpreads)
    arrival_order = "line_no" if kind is deliveries.FeedDelays else F.hash("*")

    def run_job():
        job = (
            kind(sink, source.read("match_manifest")) if needs_manifest else kind(sink)
        )
        return replay(job, [source.read(name) for name in table_names], arrival_order)

    monkeypatch.setattr("pitchtrace.sources.batch_tables.SNAPSHOT_EVERY", 2)
    original_write = BatchTable.write

    def write_and_crash(table, batch, *args):
        original_write(table, batch, *args)
        if batch == 1:
            raise OSError("stopped between writing a batch and committing it")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(BatchTable, "write", write_and_crash)
        run_job()
    assert_rows_equal(run_job(), run_duckdb(expected_sql, awkward))


def test_rerunning_completed_replay_is_idempotent(spark, awkward, tmp_path):
    first_run = to_sorted_rows(
        deliveries.stream_metadata_upsert(spark, awkward, str(tmp_path))
    )
    assert (
        to_sorted_rows(deliveries.stream_metadata_upsert(spark, awkward, str(tmp_path)))
        == first_run
    )


def test_late_correction_can_retract_a_players_only_step(spark, tmp_path):
    rows = [
        detection_row(1, 1, 0, 0),
        detection_row(2, 1, 1, 0),
        detection_row(2, 1, 50, 0, track_id=0),
    ]
    detections_df = Store(
        spark, write_tables(tmp_path, trackable_object=rows)
    ).detections
    job = positions.PlayerIntensity(Store(spark, str(tmp_path / "live")))
    assert replay(job, [detections_df], -F.col("track_id"), instalments=2).isEmpty()
    assert to_sorted_rows(job.players.read(before=1), "steps", "distance") == [(1, 1.0)]


def test_batch_rereads_positions_only_for_affected_matches(
    spark, tmp_path, monkeypatch
):
    rows = [detection_row(1, 1, 0, 0, match_id=match) for match in "1234"] + [
        detection_row(2, 1, 1, 0)
    ]
    detections_df = Store(
        spark, write_tables(tmp_path, trackable_object=rows)
    ).detections
    reread_rows = []
    original_read_buckets = BatchTable.read_buckets

    def spy_read_buckets(table, parts):
        df = original_read_buckets(table, parts)
        reread_rows.extend(to_sorted_rows(df, "match_id", "frame"))
        return df

    monkeypatch.setattr(BatchTable, "read_buckets", spy_read_buckets)
    job = positions.PlayerIntensity(Store(spark, str(tmp_path / "live")))
    result_df = replay(job, [detections_df], "frame", instalments=2)
    assert to_sorted_rows(result_df, "match_id", "steps") == [("1", 1)]
    assert reread_rows == [("1", 1)]
