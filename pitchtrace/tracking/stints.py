"""Stints: the frame intervals each player spent on the pitch, derived from the line-ups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchtrace.functions import clock
from pitchtrace.sources.store import Store
from pitchtrace.tracking.frames import HALF_TIME, period_spans
from pitchtrace.tracking.lineups import attack_direction, build_rosters
from pitchtrace.units import OBJECT_KEY

STINT_KEY = (*OBJECT_KEY, "period")


def stints(store: Store, lineups: DataFrame | None = None) -> DataFrame:
    """Return one row per listed object and recorded period, with team, role and direction if known.

    A stint is the half-open interval ``[on_frame, off_frame)``. It does not overlap the period if
    the player did not play in it. If given, ``lineups`` overrides the store's line-ups.
    """

    def time_to_frame(column: str) -> Column:
        """Convert a clock time to a frame. Substitutions from half-time on are in period 2."""
        clock_frames = clock.frames(F.concat(column, F.lit(".00")))
        in_period = (F.col("period") > 1) | (clock_frames < HALF_TIME)
        return F.coalesce(F.when(in_period, F.col("zero") + clock_frames), "end")

    return (
        build_rosters(store, lineups)
        .join(period_spans(store.timeframe), "match_id")
        .select(
            *STINT_KEY,
            "player_id",
            "team_id",
            "role",
            attack_direction().alias("direction"),
            time_to_frame("start_time").alias("on_frame"),
            time_to_frame("end_time").alias("off_frame"),
        )
    )
