import math
from collections import Counter

import pytest

from pitchtrace.llm.mixing import golden_ratio_stride, mix_sources
from tests.compare import to_sorted_rows

WEIGHTS = {"web": 6.0, None: 3.0, "books": 1.0, "unwanted": 0.0}
BLOCK_WORDS = 10


@pytest.fixture(scope="module")
def mixer(spark):
    sources = [*WEIGHTS, "unweighted"]
    rows = [(n, "word " * (n % 23), sources[n % len(sources)]) for n in range(300)]
    corpus_df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights_df = spark.createDataFrame(
        list(WEIGHTS.items()), "source string, weight double"
    )

    def build_mix(partitions=1, seed=0):
        return mix_sources(
            corpus_df.repartition(partitions), weights_df, 0.5, 2, BLOCK_WORDS, seed
        )

    return build_mix


@pytest.fixture(scope="module")
def mix(mixer):
    return mixer()


@pytest.mark.parametrize("slots", [1, 2, 10, 30_030, 2**40, 10**12 + 1])
def test_stride_is_coprime_with_slot_count_and_near_golden_ratio(slots):
    stride = golden_ratio_stride(slots)
    assert math.gcd(stride, slots) == 1 and abs(stride - 0.6180339887499 * slots) < 60


def test_every_schedule_prefix_matches_target_proportions(mix):
    slots = sorted(
        set(to_sorted_rows(mix.schedule, "slot", "source")), key=lambda slot: slot[0]
    )
    assert [slot for slot, _ in slots] == list(range(len(slots)))
    counts = Counter()
    for slot, source in slots:
        counts[source] += 1
        assert all(
            abs(counts[name] - (slot + 1) * w / 10) <= 3 for name, w in WEIGHTS.items()
        )
    assert set(counts) == {"web", None, "books"}


def test_blocks_are_full_and_words_are_unique_per_epoch(mix):
    positions, words, partial_block_counts = set(), set(), Counter()
    chunks = mix.schedule.collect()
    for chunk in chunks:
        positions |= {(chunk.slot, chunk.offset + n) for n in range(chunk.n_words)}
        words |= {
            (chunk.doc_id, chunk.epoch, chunk.first_word + n)
            for n in range(chunk.n_words)
        }
        assert chunk.first_word + chunk.n_words <= chunk.doc_id % 23
    for slot, source in {(chunk.slot, chunk.source) for chunk in chunks}:
        partial_block_counts[source] += not all(
            (slot, offset) in positions for offset in range(BLOCK_WORDS)
        )
    assert len(positions) == len(words) == sum(chunk.n_words for chunk in chunks)
    assert max(partial_block_counts.values()) <= 1


def test_mix_depends_on_seed_but_not_on_partitioning(mixer, mix):
    baseline = to_sorted_rows(mix.shares, "doc_id", "taken")
    assert to_sorted_rows(mixer(partitions=5).shares, "doc_id", "taken") == baseline
    assert to_sorted_rows(mixer(seed=1).shares, "doc_id", "taken") != baseline


def test_resampling_repeats_whole_documents(mix):
    shares = to_sorted_rows(mix.shares.filter("size > 0"), "doc_id", "taken", "size")
    expected = Counter(
        {doc_id: math.floor(taken / size + 0.5) for doc_id, taken, size in shares}
    )
    resampled = to_sorted_rows(mix.resampled())
    assert Counter(doc_id for doc_id, *_ in resampled) == expected
    assert all(text == "word " * (doc_id % 23) for doc_id, text, _ in resampled)
