"""Per-frame attributes from the feed: clock, period and possession.

Duplicate frames may conflict. They are resolved by taking the minimum non-null value of each field.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchtrace.functions import clock
from pitchtrace.operators.joins import join_lookup, is_broadcastable
from pitchtrace.units import FRAME_KEY, MINUTE, PERIOD_KEY, TWO_MINUTES
from pitchtrace.workspace import stage

# The values of possession_group.
HOME_GROUP = "home team"
AWAY_GROUP = "away team"

# The match clock at the start of the second half, in frames.
HALF_TIME = 45 * MINUTE


def get_frame_states(timeframe: DataFrame) -> DataFrame:
    """Return one row per match and frame, with ``period``, ``possession_group`` and ``carrier``."""
    return timeframe.groupBy(*FRAME_KEY).agg(
        F.min("period").alias("period"),
        F.min("possession_group").alias("possession_group"),
        F.min("possession_trackable_object").alias("carrier"),
    )


def get_frame_periods(timeframe: DataFrame) -> DataFrame:
    """Return the ``period`` of each in-play frame."""
    in_play = timeframe.filter(F.col("period").isNotNull())
    return get_frame_states(in_play).select(*FRAME_KEY, "period")


def period_spans(timeframe: DataFrame) -> DataFrame:
    """Return each recorded period's frame range [``start``, ``end``) and clock offset ``zero``.

    ``zero`` is the frame at which the period's clock would read zero. Taking the mode ignores clock
    glitches. If there are no clock values, the recording is assumed to start with the period.
    """
    frame = F.col("frame")
    clock_offset = F.coalesce(
        F.mode(frame - clock.frames(F.col("timestamp")), deterministic=True),
        F.min(frame) - F.when(F.col("period") > 1, HALF_TIME).otherwise(0),
    )
    by_period = timeframe.dropna(subset="period").groupBy(*PERIOD_KEY)
    return by_period.agg(
        F.min(frame).alias("start"),
        (F.max(frame) + 1).alias("end"),
        clock_offset.alias("zero"),
    )


def get_frames_in_play(timeframe: DataFrame, detections: DataFrame) -> DataFrame:
    """Return ``period`` and ``clock`` (in frames) for each frame of either table within a period.

    If a frame's row or either value is missing, it is imputed from the enclosing period.
    """
    spans = stage(period_spans(timeframe), "period-spans")
    reported = timeframe.select(
        *FRAME_KEY, "period", clock.frames(F.col("timestamp")).alias("clock")
    )
    frames = (
        reported.unionByName(detections.select(*FRAME_KEY), allowMissingColumns=True)
        .groupBy(*FRAME_KEY)
        .agg(F.min("period").alias("period"), F.min("clock").alias("clock"))
    )

    def matches_frame(span: Column) -> Column:
        in_range = (span["start"] <= F.col("frame")) & (F.col("frame") < span["end"])
        return F.coalesce(span["period"] == F.col("period"), in_range)

    sorted_spans = F.sort_array(
        F.collect_list(F.struct("period", "start", "end", "zero"))
    ).alias("spans")
    with_spans = join_lookup(
        frames,
        spans.groupBy("match_id").agg(sorted_spans),
        ["match_id"],
        no_larger_than=spans,
    )
    in_play = with_spans.withColumn(
        "span", F.explode(F.slice(F.filter("spans", matches_frame), 1, 1))
    )
    filled_clock = F.coalesce("clock", F.col("frame") - F.col("span.zero"))
    return in_play.select(*FRAME_KEY, "span.period", filled_clock.alias("clock"))


def get_frame_carriers(timeframe: DataFrame) -> DataFrame:
    """Return the ball ``carrier`` of each frame that has one."""
    with_carrier = timeframe.filter(F.col("possession_trackable_object").isNotNull())
    return get_frame_states(with_carrier).select(*FRAME_KEY, "carrier")


def get_frame_timestamps(timeframe: DataFrame) -> DataFrame:
    """Return the ``timestamp`` of each frame that has a valid clock."""
    valid_frames = timeframe.filter(
        clock.valid_clock_or_null(F.col("timestamp")).isNotNull()
    )
    return valid_frames.groupBy(*FRAME_KEY).agg(F.min("timestamp").alias("timestamp"))


def join_frame_attributes(
    small_df: DataFrame,
    timeframe: DataFrame,
    get_attributes: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Left-join a small DataFrame, such as a report's top-ranked rows, to per-frame attributes.

    ``get_attributes`` must return one row per frame. A large frame table is first semi-joined to
    ``small_df``, so only the required frames are aggregated. In both branches, sorting the result
    does not recompute ``small_df`` for range-partition sampling.
    """
    if is_broadcastable(timeframe):
        small_df = small_df.repartition(*FRAME_KEY)
    else:
        small_df = stage(small_df, "winners")
        timeframe = join_lookup(
            timeframe, small_df.select(*FRAME_KEY), FRAME_KEY, "semi"
        )
    return small_df.join(get_attributes(timeframe), list(FRAME_KEY), "left")


def window_id(window_frames: int = TWO_MINUTES) -> Column:
    """Return the index of the tumbling window containing a frame. Windows start at frame 0."""
    return F.floor(F.col("frame") / window_frames).alias("window_id")
