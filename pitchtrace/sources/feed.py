"""Parse and serialise the tracking feed, which has one JSON line per video frame."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchtrace.functions.strict_json import with_parsed_record
from pitchtrace.operators.parcels import Parcels, as_lists, distinct_rows, unpacked
from pitchtrace.operators.timeline import Timeline
from pitchtrace.sources.schemas import CORNER_COLUMNS, DETECTION, TRACKING_LINE
from pitchtrace.units import FRAME_KEY
from pitchtrace.workspace import TASK_ROWS, get_shuffle_partitions


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse the ``line`` column into ``record`` and report validation failures in ``reason``.

    The reason is ``unreadable``, ``missing_field``, ``short_corners``, or null for a valid line.
    The raw text is retained only for invalid lines. Other columns pass through unchanged.
    """
    record = F.col("record")
    corners = record["image_corners_projection"]
    has_missing_field = (
        record["frame"].isNull()
        | record["possession"].isNull()
        | corners.isNull()
        | record["data"].isNull()
        | F.exists(
            record["data"],
            lambda d: d["track_id"].isNull() | (d["x"] + d["y"]).isNull(),
        )
    )
    reason = (
        F.when(record.isNull(), "unreadable")
        .when(has_missing_field, "missing_field")
        .when(F.size(corners).between(1, len(CORNER_COLUMNS) - 1), "short_corners")
    )
    parsed = with_parsed_record(lines, "line", TRACKING_LINE).withColumn(
        "reason", reason
    )
    return parsed.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))


def filter_valid(parsed: DataFrame) -> DataFrame:
    """Return the parsed lines or documents that passed validation."""
    return parsed.filter(F.col("reason").isNull())


def filter_invalid(parsed: DataFrame) -> DataFrame:
    """Return the lines or documents to quarantine, with their location, raw text and reason."""
    return parsed.filter(F.col("reason").isNotNull()).drop("record")


def extract_detections(parsed: DataFrame) -> DataFrame:
    """Extract ``trackable_object`` rows from valid lines. Requires a ``match_id`` column."""
    return filter_valid(parsed).select(
        "record.frame", "match_id", F.inline("record.data")
    )


def extract_timeframe(parsed: DataFrame, *extra_columns: str) -> DataFrame:
    """Extract one ``timeframe`` row per valid line, appending the input's ``extra_columns``."""
    corners = F.col("record.image_corners_projection")
    return filter_valid(parsed).select(
        "record.frame",
        "match_id",
        "record.timestamp",
        "record.period",
        F.col("record.possession.group").alias("possession_group"),
        F.col("record.possession.trackable_object").alias(
            "possession_trackable_object"
        ),
        *(
            F.get(corners, index).alias(name)
            for index, name in enumerate(CORNER_COLUMNS)
        ),
        *extra_columns,
    )


def build_fact_tables(parsed: DataFrame) -> dict[str, DataFrame]:
    return {
        "trackable_object": extract_detections(parsed),
        "timeframe": extract_timeframe(parsed),
    }


def serialise_lines(detections: DataFrame, timeframe: DataFrame) -> DataFrame:
    """Serialise each frame present in either table to a valid JSON ``line``.

    Exact duplicate detections are removed. If a frame has several timeframe rows, all values come
    from a single one. Each match's frames are in ascending order across consecutive partitions, so
    the output can be written without another shuffle.
    """
    corners = F.array(*CORNER_COLUMNS)
    record = F.struct(
        "frame",
        "timestamp",
        "period",
        F.struct(
            F.col("possession_group").alias("group"),
            F.col("possession_trackable_object").alias("trackable_object"),
        ).alias("possession"),
        F.when(F.exists(corners, F.isnull), F.array())
        .otherwise(corners)
        .alias("image_corners_projection"),
        "data",
    )
    # Quotes inside JSON strings are escaped, so this can only match the null z field itself.
    line = F.replace(
        F.to_json(record, {"ignoreNullFields": "false"}), F.lit(',"z":null')
    )
    return _assemble_frames(detections, timeframe).select(
        *FRAME_KEY, line.alias("line")
    )


def extract_frame_number(line_column: str) -> Column:
    """Extract ``frame`` from a line produced by ``serialise_lines``."""
    first_field = F.substring_index(line_column, ",", 1)
    return F.substring_index(first_field, ":", -1).try_cast("bigint").alias("frame")


def extract_object_count(line_column: str) -> Column:
    """Return the length of ``data`` as ``object_count`` for a line from ``serialise_lines``."""
    return (
        F.regexp_count(line_column, F.lit(r'\{"track_id":'))
        .cast("bigint")
        .alias("object_count")
    )


def _assemble_frames(detections: DataFrame, timeframe: DataFrame) -> DataFrame:
    """Build each frame's timeframe row and ``data`` array with one range shuffle of packed rows."""
    timeline = Timeline(["match_id"])
    block_key = ["match_id", "block"]
    headers, objects = (
        Parcels(timeline.cut(df), block_key) for df in (timeframe, detections)
    )
    contents = {"headers": headers.contents, "objects": objects.contents}

    def assemble_block(key: tuple[pa.Scalar, ...], packed_rows: pa.Table) -> pa.Table:
        frames = _assemble_block_frames(
            *(unpacked(packed_rows[name], contents[name]) for name in contents)
        )
        return frames.append_column("match_id", pa.repeat(key[1], len(frames)))

    # Base the partition count on the row count, since packed size is a poor proxy for text size.
    row_count = detections.count() + timeframe.count()
    num_partitions = max(
        get_shuffle_partitions(timeframe.sparkSession), row_count // TASK_ROWS
    )
    output_fields = [*timeframe.dtypes, ("data", f"array<{DETECTION.simpleString()}>")]
    return (
        headers.packed("headers")
        .unionByName(objects.packed("objects", distinct=True), allowMissingColumns=True)
        .withColumn("lot", F.xxhash64("match_id"))
        .repartitionByRange(num_partitions, "lot", *block_key)
        .groupBy("lot", *block_key)
        .applyInArrow(assemble_block, ", ".join(map(" ".join, output_fields)))
    )


def _assemble_block_frames(headers: pa.Table, objects: pa.Table) -> pa.Table:
    """Return each frame's first header in sort order (null timestamps last) and distinct objects."""

    def sort_ascending(table: pa.Table, *columns: str) -> pa.Table:
        return table.sort_by(
            [(name, "ascending") for name in columns], null_placement="at_start"
        )

    header_columns = [name for name in headers.column_names if name != "frame"]
    headers = headers.append_column("no_clock", headers["timestamp"].is_null())
    headers = sort_ascending(headers, "frame", "no_clock", *header_columns)
    objects = sort_ascending(distinct_rows(objects), "frame", *DETECTION.names)
    frame_numbers = pa.concat_arrays(
        [table["frame"].combine_chunks() for table in (headers, objects)]
    )
    frames = frame_numbers.unique().sort(null_placement="at_start")

    first_headers = headers.select(header_columns).take(
        pc.index_in(frames, headers["frame"].combine_chunks())
    )
    frame_indices = pc.index_in(objects["frame"], frames).to_numpy()
    data = as_lists(objects.select(DETECTION.names), frame_indices, len(frames))
    return first_headers.append_column("frame", frames).append_column("data", data)
