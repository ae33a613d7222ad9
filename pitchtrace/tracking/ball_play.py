"""Possession spells and ball carrier changes, both derived from the frame table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchtrace.operators.runs import find_run_segments
from pitchtrace.operators.timeline import Timeline
from pitchtrace.tracking.frames import get_frame_carriers, get_frame_states
from pitchtrace.units import FPS, PERIOD_KEY

# Maximum number of frames the ball may take to get from one carrier to the next.
TRANSFER_FRAMES = 5 * FPS


def spells(timeframe: DataFrame) -> DataFrame:
    """Return runs of consecutive frames with the same period and possession group.

    ``carriers`` counts a spell's distinct ball carriers. A spell ends in a ``turnover`` if another
    group has the ball in the very next frame.
    """
    timeline = Timeline(PERIOD_KEY, ahead=1)
    in_possession = timeline.cut(
        get_frame_states(timeframe).dropna(subset=["period", "possession_group"])
    )
    is_turnover = timeline.value_at("possession_group", 1) != F.col("possession_group")
    keys = [*PERIOD_KEY, "possession_group"]
    segments = find_run_segments(
        timeline.trim(in_possession.withColumn("lost", is_turnover)),
        keys,
        F.count_if("lost").alias("losses"),
        F.collect_set("carrier").alias("carriers"),
    )
    return (
        segments.withColumn("carrier", F.explode_outer("carriers"))
        .groupBy(*keys, "first_frame")
        .agg(
            F.max("last_frame").alias("last_frame"),
            F.count_distinct("carrier").alias("carriers"),
            (F.max("losses") > 0).alias("turnover"),
        )
        .select(
            "match_id", "first_frame", "last_frame", *keys[1:], "carriers", "turnover"
        )
    )


def carrier_changes(timeframe: DataFrame) -> DataFrame:
    """Return one row per change of ball carrier, with the frame and object before and after."""
    timeline = Timeline(["match_id"], behind=TRANSFER_FRAMES)
    touches = timeline.cut(get_frame_carriers(timeframe)).withColumns(
        {
            "from_frame": F.lag("frame").over(timeline.window()),
            "from_object": F.lag("carrier").over(timeline.window()),
        }
    )
    return (
        timeline.trim(touches)
        .filter(F.col("from_object") != F.col("carrier"))
        .filter(F.col("frame") - F.col("from_frame") <= TRANSFER_FRAMES)
        .withColumnsRenamed({"frame": "to_frame", "carrier": "to_object"})
        .select("match_id", "from_frame", "to_frame", "from_object", "to_object")
    )
