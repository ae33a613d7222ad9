"""Compare redelivered matches with the stored versions and incrementally update player totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchtrace.functions.geometry import length
from pitchtrace.operators.joins import join_lookup
from pitchtrace.sources import feed
from pitchtrace.sources.batch_tables import KeyedTable
from pitchtrace.sources.inbox import Inbox, TableInbox
from pitchtrace.sources.store import LINE_QUARANTINE, Store
from pitchtrace.tracking.movement import compute_padded_steps, build_step_timeline
from pitchtrace.tracking.positions import DEDUP_ORDER, filter_identified
from pitchtrace.units import FIVE_MINUTES, OBJECT_KEY
from pitchtrace.workspace import stage, stage_all


def compare_redelivered_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Report per-object differences between redelivered matches and their stored versions."""
    return diff_redelivered_matches(
        Store(spark, folder), TableInbox.open(spark, folder)
    )


def diff_redelivered_matches(store: Store, inbox: Inbox) -> DataFrame:
    """Compute each object's shared, lost and gained frame counts and its position shifts.

    Only matches in both the store and the inbox are compared, and the ball is included. Shifts are
    measured in metres over the shared frames and are null if there are none.
    """
    lines = inbox.lines()
    delivered_matches = feed.filter_valid(lines).select("match_id").distinct()
    common_matches = stage(
        delivered_matches.intersect(store.detections.select("match_id").distinct()),
        "matches",
    )

    def select_positions(detections: DataFrame, alias: str) -> DataFrame:
        filtered = join_lookup(
            filter_identified(detections), common_matches, ["match_id"], "semi"
        )
        return filtered.select(
            *OBJECT_KEY, "frame", F.struct(*DEDUP_ORDER).alias(alias)
        )

    old, new = F.col("old"), F.col("new")
    shift = length(new["x"] - old["x"], new["y"] - old["y"])
    return (
        select_positions(store.detections, "old")
        .unionByName(
            select_positions(feed.extract_detections(lines), "new"),
            allowMissingColumns=True,
        )
        .groupBy(*OBJECT_KEY, "frame")
        .agg(F.min(old).alias("old"), F.min(new).alias("new"))
        .groupBy(*OBJECT_KEY)
        .agg(
            F.count(shift).alias("shared_frames"),
            F.count_if(new.isNull()).alias("lost_frames"),
            F.count_if(old.isNull()).alias("gained_frames"),
            F.avg(shift).alias("mean_shift"),
            F.max(shift).alias("max_shift"),
        )
    )


class PlayerTotals:
    """Incrementally maintained total and peak five-minute distance per person across all matches.

    A maximum cannot be retracted by subtraction, so per-match metrics are stored as well. Each
    delivery replaces the metrics for its matches, and only the affected totals are recomputed.
    """

    def __init__(self, store: Store) -> None:
        metrics_schema = (
            "trackable_object bigint, distance double, peak_distance double"
        )
        self.store = store
        self.by_match = KeyedTable(
            store, "match_figures", f"match_id string, {metrics_schema}", ["match_id"]
        )
        self.totals = KeyedTable(
            store,
            "player_totals",
            f"{metrics_schema}, match_count bigint",
            ["trackable_object"],
        )

    def start_from(self, detections: DataFrame) -> None:
        """Write the metrics and totals for the stored matches as the initial batch."""
        self.by_match.upsert(_compute_match_metrics(detections), batch=0)
        self.totals.upsert(_aggregate_totals(self.by_match.changes(0)), batch=0)

    def apply(self, inbox: Inbox) -> None:
        """Upsert matches with at least one valid line, without reading other matches' positions.

        Totals are written first. If the job fails between the two writes, the old per-match metrics
        still identify which totals to recompute, so the delivery is safe to retry.
        """
        lines = inbox.lines()
        matches, new_metrics = stage_all(
            matches=feed.filter_valid(lines).select("match_id").distinct(),
            figures=_compute_match_metrics(feed.extract_detections(lines)),
        )
        self.totals.upsert(
            _recompute_affected_totals(self.by_match.read(), matches, new_metrics)
        )
        has_no_steps = F.col("trackable_object").isNull()
        self.by_match.upsert(
            matches.join(new_metrics, "match_id", "left"), deleted=has_no_steps
        )
        delivered_matches = lines.select("match_id").distinct()
        self.store.replace_matches(
            LINE_QUARANTINE, feed.filter_invalid(lines), delivered_matches
        )


def refresh_player_totals(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Apply a delivery and return each person's updated and previous totals across all matches."""
    target = PlayerTotals(Store.for_output(spark, output, "player-totals"))
    target.start_from(Store(spark, folder).detections)
    target.apply(TableInbox.open(spark, folder).unpack(documents=False, unlisted=True))
    previous = target.totals.changes(0).select(
        "trackable_object",
        F.col("distance").alias("previous_distance"),
        F.col("peak_distance").alias("previous_peak"),
    )
    current = target.totals.read().select(
        "trackable_object", "match_count", "distance", "peak_distance"
    )
    return current.join(previous, "trackable_object", "left").fillna(
        0.0, "previous_distance"
    )


def _compute_match_metrics(detections: DataFrame) -> DataFrame:
    timeline = build_step_timeline(ahead=FIVE_MINUTES)
    rolling_distance = timeline.sum_between("distance", 0, FIVE_MINUTES)
    windows = timeline.trim(
        compute_padded_steps(detections, timeline).withColumn(
            "window", rolling_distance
        )
    )
    return windows.groupBy(*OBJECT_KEY).agg(
        F.sum("distance").alias("distance"), F.max("window").alias("peak_distance")
    )


def _recompute_affected_totals(
    stored_metrics: DataFrame, matches: DataFrame, new_metrics: DataFrame
) -> DataFrame:
    """Recompute totals for the people in ``matches``, using ``new_metrics`` for those matches.

    Replaced metrics are set to null rather than dropped, so the same pass finds affected totals.
    """
    changed = F.col("changed")
    flagged = stored_metrics.join(
        matches.withColumn("changed", F.lit(True)), "match_id", "left"
    )
    value_columns = stored_metrics.drop("trackable_object").columns
    nullified = flagged.withColumns(
        {name: F.when(changed.isNull(), F.col(name)) for name in value_columns}
    )
    current = nullified.unionByName(new_metrics.withColumn("changed", F.lit(True)))
    return (
        _aggregate_totals(current, F.bool_or(changed).alias("changed"))
        .filter(changed)
        .drop("changed")
    )


def _aggregate_totals(match_metrics: DataFrame, *extra_aggs: Column) -> DataFrame:
    totals = match_metrics.groupBy("trackable_object").agg(
        F.count("match_id").alias("match_count"),
        F.sum("distance").alias("distance"),
        F.max("peak_distance").alias("peak_distance"),
        *extra_aggs,
    )
    return totals.fillna(0.0, "distance")
