"""Mix sources to target weights on a golden-ratio schedule, using only DataFrame functions.

Each source's documents are reshuffled every epoch, concatenated and split into blocks with a fixed
word count. The mix is a sequence of N slots, one per block. Slot ``i`` maps to the point
``i * stride mod N``, where ``stride / N`` approximates the golden section, and the sources'
cumulative block counts determine which source owns that point. A source's k-th slot is assigned its
k-th block. Because the points are a permutation of 0..N-1, each source gets exactly its block
count, and any contiguous range of the mix is within a few blocks of the target proportions.

Positions come from range-partitioned prefix sums, so a single source may be as large as the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchtrace.llm.tables import document_key, with_prefix_sums
from pitchtrace.operators.joins import join_lookup
from pitchtrace.workspace import get_shuffle_partitions, stage

WORD = r"[^\x20\x09-\x0D]+"
GOLDEN_SECTION = (math.sqrt(5) - 1) / 2

# Number of equal-width bins used to match points to their sources with an equi-join.
_POINT_CELLS = 1 << 12


@dataclass(frozen=True)
class SourceMix:
    """The word allocations and block schedule for a mix of ``documents``.

    ``shares`` has one row per input row: ``doc_id``, ``source``, its ``size`` in words, the
    ``source_size``, the source's ``target`` and the words ``taken`` from the row across all epochs.

    ``schedule`` has one row per document segment in a block: the block's ``slot``, the segment's
    ``offset`` in the block, ``source``, ``doc_id``, ``epoch``, ``first_word`` and ``n_words``.
    """

    documents: DataFrame
    shares: DataFrame
    schedule: DataFrame

    def resampled(self) -> DataFrame:
        """Return the input rows, each repeated as many times as it was sampled.

        Texts are never truncated: the one that crosses a source's target is included if at least
        half of it was sampled. Rows with the same id, source and text are treated as duplicates.
        """
        copies = (
            self.shares.filter("taken > 0")
            .select(
                "identity",
                F.round(F.col("taken") / F.col("size")).cast("int").alias("copies"),
            )
            .select("identity", F.explode(F.array_repeat(F.lit(True), F.col("copies"))))
        )
        rows = self.documents.select(
            _document_source_key().alias("identity"), F.struct("*").alias("row")
        )
        return (
            rows.dropDuplicates(["identity"]).join(copies, "identity").select("row.*")
        )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    size_factor: float = 1.0,
    max_epochs: float = 1.0,
    block_words: int = 1024,
    seed: int = 0,
) -> SourceMix:
    """Allocate ``size_factor`` times the corpus word count by ``weights(source, weight)``.

    Each source is capped at ``max_epochs`` times its size. Any shortfall is redistributed by weight
    to sources with remaining capacity. Each source's target is rounded to the nearest word.

    A null source is treated as a regular source. Multiple weights for a source are summed, and
    sources without a positive weight are not sampled. Null and blank texts have size 0 and are
    never sampled. Duplicate rows count as separate documents. The result depends on ``seed``, not
    on the partitioning.
    """
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    doc_sizes = documents.select(
        F.monotonically_increasing_id().alias("row"),
        _document_source_key().alias("identity"),
        _source_join_key().alias("origin"),
        word_count.alias("size"),
    )
    doc_sizes = stage(doc_sizes, "sizes")
    epochs = max(math.ceil(max_epochs), 1)
    sources = stage(
        _compute_source_targets(
            doc_sizes, weights, size_factor, max_epochs, block_words
        ),
        "sources",
    )

    segments = _split_into_blocks(doc_sizes, sources, epochs, block_words, seed)
    schedule = segments.join(_assign_block_slots(sources), "block")
    sampled_words = schedule.groupBy("row").agg(F.sum("n_words").alias("taken"))
    shares = join_lookup(doc_sizes, sources, ["origin"], spread_by="row").join(
        sampled_words, "row", "left"
    )

    id_cols = F.col("identity.key.doc_id"), F.col("origin.source")
    return SourceMix(
        documents,
        shares.fillna(0, ["taken"]).select(
            *id_cols, "size", "source_size", "target", "taken", "identity"
        ),
        schedule.select("slot", "offset", *id_cols, "epoch", "first_word", "n_words"),
    )


def assign_cyclic_weights(documents: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, ordered by code point with nulls last."""
    sources = documents.select("source").distinct()
    ranked = with_prefix_sums(sources, [F.asc_nulls_last("source")], rank=F.lit(1))
    index = (F.col("rank") % len(weights)).cast("int")
    return ranked.select(
        "source", F.get(F.lit(list(map(float, weights))), index).alias("weight")
    )


def golden_ratio_stride(num_slots: int) -> int:
    """Return a low-discrepancy stride coprime to ``num_slots`` and near its golden section.

    The discrepancy of its multiples is bounded by the sum of the continued fraction terms of
    ``stride / num_slots``.
    """

    def discrepancy_bound(stride: int) -> int:
        total, dividend = 0, num_slots
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total

    ideal = round(num_slots * GOLDEN_SECTION)
    candidates = sorted(
        range(max(ideal - 200, 1), ideal + 200), key=lambda stride: abs(stride - ideal)
    )
    return min(
        [stride for stride in candidates if math.gcd(stride, num_slots) == 1][:16],
        key=discrepancy_bound,
    )


def _source_join_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct("source")


def _document_source_key() -> Column:
    return F.struct(document_key().alias("key"), "source")


def _compute_source_targets(
    doc_sizes: DataFrame,
    weights: DataFrame,
    size_factor: float,
    max_epochs: float,
    block_words: int,
) -> DataFrame:
    """Compute each source's target word count and its cumulative word and block offsets."""
    positive_weights = weights.filter("weight > 0").groupBy(
        _source_join_key().alias("origin")
    )
    sources = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = sources.join(
        positive_weights.agg(F.sum("weight").alias("weight")), "origin", "left"
    )
    sources = stage(
        sources.withColumn("weight", F.col("weight").cast("double")), "source-sizes"
    )

    capacity = F.col("source_size") * float(max_epochs)
    rate = _solve_words_per_weight(sources, capacity, size_factor)
    target = F.when(F.col("weight").isNull(), 0.0).otherwise(
        F.least(F.col("weight") * rate, capacity)
    )
    sources = (
        sources.withColumn("target", target)
        .withColumn("quota", F.round("target").cast("long"))
        .withColumn("blocks", F.expr(f"(quota + {block_words - 1}) div {block_words}"))
    )
    return with_prefix_sums(
        sources,
        [F.col("origin")],
        words_before=F.col("source_size"),
        first_block=F.col("blocks"),
    )


def _solve_words_per_weight(
    sources: DataFrame, capacity: Column, size_factor: float
) -> float:
    """Compute the words per unit of weight for sources below capacity, using water-filling."""
    rate = 0.0
    while True:
        is_capped = F.col("weight") * rate >= capacity
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, capacity)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (
                next_rate := (size_factor * total_words - (capped_words or 0))
                / uncapped_weight
            )
            <= rate
        ):
            return rate
        rate = next_rate


def _assign_block_slots(sources: DataFrame) -> DataFrame:
    """Map each ``slot`` to a ``block``. Blocks are numbered consecutively across sources."""
    spark = sources.sparkSession
    num_slots = sources.agg(F.sum("blocks")).first()[0] or 0
    bin_width = num_slots // _POINT_CELLS + 1
    point = (
        F.col("id").cast("decimal(19,0)")
        * golden_ratio_stride(max(num_slots, 1))
        % max(num_slots, 1)
    )
    points = (
        spark.range(0, num_slots, 1, get_shuffle_partitions(spark))
        .select(F.col("id").alias("slot"), point.cast("long").alias("point"))
        .withColumn("cell", F.expr(f"point div {bin_width}"))
    )
    source_bins = sources.filter("blocks > 0").selectExpr(
        "first_block",
        "blocks",
        f"explode(sequence(first_block div {bin_width},"
        f" (first_block + blocks - 1) div {bin_width})) AS cell",
    )
    source_slots = join_lookup(points, source_bins, ["cell"], spread_by="slot").filter(
        "point >= first_block AND point < first_block + blocks"
    )
    sort_cols = [F.col("first_block"), F.col("slot")]
    ranked = with_prefix_sums(
        source_slots.select(*sort_cols), sort_cols, block=F.lit(1)
    )
    return ranked.drop("first_block")


def _split_into_blocks(
    doc_sizes: DataFrame, sources: DataFrame, epochs: int, block_words: int, seed: int
) -> DataFrame:
    """Concatenate each source's shuffled epochs, truncate to its quota and split into blocks."""
    doc_epochs = (
        doc_sizes.filter("size > 0")
        .withColumn("epoch", F.explode(F.lit(list(range(epochs)))))
        .withColumn("draw", F.xxhash64(F.lit(seed), "epoch", "identity"))
    )
    sort_cols = [F.col(name) for name in ("origin", "epoch", "draw", "identity", "row")]
    doc_positions = with_prefix_sums(doc_epochs, sort_cols, position=F.col("size"))

    block_indices = F.expr(
        f"sequence(start div {block_words}, (end - 1) div {block_words})"
    )
    segment_start = F.greatest("start", F.col("rank") * block_words)
    segment_end = F.least("end", (F.col("rank") + 1) * block_words)
    return (
        join_lookup(doc_positions, sources, ["origin"], spread_by="row")
        .withColumn("start", F.col("position") - epochs * F.col("words_before"))
        .withColumn("end", F.least(F.col("start") + F.col("size"), "quota"))
        .filter("start < end")
        .withColumn("rank", F.explode(block_indices))
        .select(
            "row",
            "identity",
            "origin",
            "epoch",
            (F.col("first_block") + F.col("rank")).alias("block"),
            (segment_start % block_words).alias("offset"),
            (segment_start - F.col("start")).alias("first_word"),
            (segment_end - segment_start).alias("n_words"),
        )
    )
