"""End-to-end pipeline from raw tracking files to each match's peak intensity and maximum spread."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchtrace.operators.peaks import find_earliest_peak
from pitchtrace.sources import feed
from pitchtrace.sources.inbox import Inbox, TableInbox
from pitchtrace.sources.store import LINE_QUARANTINE, Store
from pitchtrace.tracking.movement import DISTANCE_TOLERANCE
from pitchtrace.tracking.paths import (
    compute_long_path_windows,
    compute_short_path_windows,
)
from pitchtrace.tracking.positions import long_series, filter_people, filter_identified
from pitchtrace.tracking.spacing import SPREAD_TOLERANCE, window_spreads
from pitchtrace.units import FIVE_MINUTES, OBJECT_KEY


def raw_feed_match_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Report peak five-minute intensity and maximum two-minute spread per delivered match."""
    inbox = TableInbox.open(spark, folder).unpack(documents=False)
    return report_deliveries(inbox, Store.for_output(spark, output, "feed-report"))


def report_deliveries(inbox: Inbox, store: Store) -> DataFrame:
    """Load an inbox's detections into ``store`` and write ``match_report`` to the same store.

    The report covers only identified objects. If a match has no movement steps or no object pairs,
    the corresponding metrics are null.
    """
    lines = inbox.lines()
    store.write_all(
        {
            "trackable_object": feed.extract_detections(lines),
            LINE_QUARANTINE: feed.filter_invalid(lines),
        }
    )
    detections = filter_identified(store.detections)
    report = (
        feed.filter_valid(lines)
        .select("match_id")
        .distinct()
        .join(_get_peak_intensity(detections), "match_id", "left")
        .join(_get_max_spread_window(detections), "match_id", "left")
    )
    return store.write("match_report", report)


def _get_peak_intensity(detections: DataFrame) -> DataFrame:
    def select_candidates(windows: DataFrame) -> DataFrame:
        candidates = windows.filter(F.col("distance").isNotNull())
        return candidates.select(*OBJECT_KEY, "block", "frame", "window_distance")

    people = filter_people(detections)
    windows = long_series(people).route(
        people,
        calm=lambda df: select_candidates(compute_short_path_windows(df, FIVE_MINUTES)),
        hot=lambda df: select_candidates(compute_long_path_windows(df, FIVE_MINUTES)),
    )
    peaks = find_earliest_peak(
        windows,
        ["match_id"],
        "window_distance",
        DISTANCE_TOLERANCE,
        across=["trackable_object"],
    )
    return peaks.select(
        "match_id",
        F.col("trackable_object").alias("peak_object"),
        F.col("frame").alias("peak_frame"),
        F.col("best").alias("peak_distance"),
    )


def _get_max_spread_window(detections: DataFrame) -> DataFrame:
    max_spread = F.max("total_distance").over(Window.partitionBy("match_id"))
    return (
        window_spreads(detections)
        .withColumn("largest", max_spread)
        .filter(F.col("total_distance") >= F.col("largest") - SPREAD_TOLERANCE)
        .groupBy("match_id")
        .agg(
            F.min("window_id").alias("spread_window"),
            F.max("largest").alias("spread_distance"),
        )
    )
