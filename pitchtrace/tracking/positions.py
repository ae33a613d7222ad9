"""Deduplicate raw detections to one position per object and frame.

The feed contains duplicates and corrections, and sometimes assigns two tracks to one object. When
a job needs a single position, the row with the lowest track id, then lowest coordinates, is kept.

Jobs partition either by object or by frame. Deduplication reuses the shuffle that the job already
needs; only the rows of hot keys are pre-aggregated before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchtrace.operators.hot_keys import HotKeys
from pitchtrace.operators.layout import reorder_for_compression
from pitchtrace.operators.ranking import first_row_per_value, lowest
from pitchtrace.operators.runs import find_block_segments
from pitchtrace.operators.timeline import Timeline
from pitchtrace.units import FPS, FRAME_KEY, OBJECT_KEY, PASSAGE_KEY, PERIOD_KEY
from pitchtrace.workspace import get_shuffle_partitions

DEDUP_ORDER = ("track_id", "x", "y")
_POSITION_KEY = (*OBJECT_KEY, "frame")

# Row count above which a frame is a hot key; a pitch normally has about two dozen objects.
CROWD_ROWS = 1000
# Row count per match above which an object is a hot key; a match has 60,000 frames.
SERIES_ROWS = 100_000
# A passage is a bucket of this many consecutive frames, normally with fewer than CROWD_ROWS rows.
PASSAGE_FRAMES = 2 * FPS

NO_HOT_FRAMES = HotKeys(FRAME_KEY, None)


def filter_people(detections: DataFrame) -> DataFrame:
    """Exclude ball detections, which are the only rows with a non-null ``z``."""
    return detections.filter(F.col("z").isNull()).drop("z")


def filter_identified(detections: DataFrame) -> DataFrame:
    """Keep detections with a non-null object id."""
    return detections.filter(F.col("trackable_object").isNotNull())


def filter_identified_people(detections: DataFrame) -> DataFrame:
    """Keep detections of people with a non-null object id."""
    return filter_identified(filter_people(detections))


def passage() -> Column:
    """Return the frame number that identifies a row's passage. Null frames map to passage 0."""
    frame = F.col("frame")
    return F.coalesce(frame - frame % PASSAGE_FRAMES, F.lit(0))


def repartition_by_passage(rows: DataFrame) -> DataFrame:
    """Add ``passage`` and repartition by match and passage. Not suitable for hot frames.

    Consecutive frames contain the same objects, so co-locating them improves compression.
    Grouping by ``PASSAGE_FRAME_KEY`` needs no further shuffle.
    """
    # Halve the partition size, since a task may hold its passages' line-ups as well as their rows.
    num_partitions = 2 * get_shuffle_partitions(rows.sparkSession)
    with_passage = rows.select(
        *rows.drop("match_id").columns, "match_id", passage().alias("passage")
    )
    return reorder_for_compression(with_passage, "frame").repartition(
        num_partitions, *PASSAGE_KEY
    )


def crowded_frames(
    detections: DataFrame, weight: Column | int = 1, *, by_passage: bool = False
) -> HotKeys:
    """Find hot frames, which have too many rows to collect into one array.

    With ``by_passage``, frames are only counted in passages large enough to contain a hot frame.
    """
    if by_passage:
        with_passage = detections.withColumn("passage", passage())
        _, hot_rows = HotKeys.find(with_passage, PASSAGE_KEY, CROWD_ROWS, weight).split(
            with_passage
        )
        return NO_HOT_FRAMES if hot_rows is None else crowded_frames(hot_rows, weight)
    return HotKeys.find(detections, FRAME_KEY, CROWD_ROWS, weight)


def long_series(detections: DataFrame, keys: Sequence[str] = OBJECT_KEY) -> HotKeys:
    """Find series with too many rows to process in a single task."""
    return HotKeys.find(detections, keys, SERIES_ROWS)


def get_series_positions(
    detections: DataFrame, timeline: Timeline, long: HotKeys | None = None
) -> DataFrame:
    """Return one position per series and frame, in blocks ready for ``timeline.window``.

    Pass a precomputed ``long_series`` result as ``long`` to avoid an extra scan.
    """
    blocks = (long or long_series(detections)).route(
        detections,
        timeline.whole,
        lambda hot_rows: timeline.cut(standing_rows(hot_rows)),
    )
    window = timeline.window(*map(F.asc_nulls_last, _get_dedup_order(detections)))
    return first_row_per_value(blocks, "frame", window).drop("track_id")


def get_positions_with_period(
    detections: DataFrame, periods: DataFrame, *, long: bool
) -> DataFrame:
    """Return one position per series and frame in ``periods``, with that frame's ``period``.

    Joining on frame would break the partitioning by series. Instead, each series gets a marker
    row before every contiguous run of a period's frames, which is forward-filled in the shuffle
    that sorts the series. Series are split into blocks only if ``long`` is true.
    """
    timeline = Timeline(OBJECT_KEY)
    frame = F.col("frame")
    run = F.struct("period", "last_frame").alias("run")
    markers = (
        timeline.cut(detections)
        .select(*OBJECT_KEY, "block")
        .distinct()
        .join(find_block_segments(periods, PERIOD_KEY), ["match_id", "block"])
        .select(*OBJECT_KEY, F.col("first_frame").alias("frame"), run)
    )
    positions = detections
    partition_keys = list(OBJECT_KEY)
    if long:
        positions = standing_rows(detections)
        partition_keys = [*partition_keys, "block"]
    rows = timeline.cut(
        positions.unionByName(markers, allowMissingColumns=True)
    ).repartition(*partition_keys)

    detection_frame = F.when(F.col("run").isNull(), frame)
    window = Window.partitionBy(*partition_keys).orderBy(
        frame, detection_frame, *map(F.asc_nulls_last, DEDUP_ORDER)
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    annotated = rows.withColumns(
        {
            "within": F.last("run", ignorenulls=True).over(running_window),
            "repeated": F.lag(detection_frame).over(window).eqNullSafe(frame),
        }
    )
    deduplicated = annotated.filter(
        ~F.col("repeated") & (detection_frame <= F.col("within.last_frame"))
    )
    return deduplicated.select(*_POSITION_KEY, "within.period", "x", "y")


def frame_positions(
    detections: DataFrame,
    crowds: HotKeys | None = None,
    keys: Sequence[str] = FRAME_KEY,
) -> DataFrame:
    """Return one position per object and frame, partitioned by frame except for hot frames.

    Pass a precomputed ``crowded_frames`` result as ``crowds`` to avoid an extra scan. ``keys`` are
    the columns that identify a frame.
    """
    window = Window.partitionBy(*keys).orderBy("trackable_object", *DEDUP_ORDER)
    deduplicated = (crowds or crowded_frames(detections)).route(
        detections,
        lambda regular_rows: first_row_per_value(
            regular_rows, "trackable_object", window
        ),
        standing_rows,
    )
    return deduplicated.drop("track_id")


def standing_rows(detections: DataFrame) -> DataFrame:
    """Deduplicate to one row per object and frame using a skew-safe aggregation."""
    order_columns = _get_dedup_order(detections)
    return lowest(
        detections,
        _POSITION_KEY,
        order_columns,
        nullable=order_columns[len(DEDUP_ORDER) :],
    )


def get_ball_positions(detections: DataFrame) -> DataFrame:
    """Return one ``x``, ``y`` and ``z`` per match and frame in which the ball was detected."""
    ball_detections = detections.filter(F.col("z").isNotNull())
    return lowest(ball_detections, FRAME_KEY, [*DEDUP_ORDER, "z"]).drop("track_id")


def _get_dedup_order(detections: DataFrame) -> list[str]:
    """Return ``DEDUP_ORDER`` followed by other non-key columns, such as ``z``, as tie-breakers."""
    excluded = (*_POSITION_KEY, *DEDUP_ORDER)
    return [
        *DEDUP_ORDER,
        *(name for name in detections.columns if name not in excluded),
    ]
