from random import Random

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import example, given, settings
from hypothesis import strategies as st

from pitchtrace.llm import simhash
from pitchtrace.llm.range_hashes import hash_byte_ranges
from pitchtrace.operators.graphs import connected_components
from tests.compare import to_sorted_rows
from tests.llm import brute_force


@pytest.mark.parametrize("seed", [0, 42, 2**64 - 1])
def test_all_byte_range_hashes_match_xxhash(seed):
    data = np.frombuffer(Random(2).randbytes(140), np.uint8)
    starts, ends = np.triu_indices(len(data) + 1)
    expected = [
        xxhash.xxh64_intdigest(data[span], seed) for span in map(slice, starts, ends)
    ]
    assert hash_byte_ranges(data, starts, ends, seed).tolist() == expected


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text("aZÉ\x00\x1c\xa0 \t\n\x0b\x0c\r", max_size=40), min_size=1
    )
)
@example(["same " * 258, "same " * 259, "x" * 100_000, " ", " a"])
def test_fingerprints_are_independent_of_other_texts_in_batch(texts):
    actual = simhash.fingerprints(pa.array(texts, pa.string()), 4).to_pylist()
    assert [value % 2**64 for value in actual] == list(
        map(brute_force.fingerprint, texts)
    )


@pytest.mark.parametrize("count", [0, 10**6, 10**11])
def test_similar_fingerprints_share_a_blocking_key_at_every_corpus_size(count):
    rng = Random(0)
    masks = simhash.key_masks(count, 4)
    for _ in range(2000):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & differing_bits == 0 for mask in masks)
    assert all(count / 2 ** (mask % 2**64).bit_count() < 100 for mask in masks)


def test_links_connect_chains_and_hot_buckets_split_into_tiles(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE_FINGERPRINTS", 20)
    rng, fingerprints, chain_tail = Random(1), set(), -1

    def flip_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(63), n_bits))

    for step in range(100):
        chain_tail = flip_bits(chain_tail, 5 if step % 25 == 0 else 4)
        fingerprints |= {chain_tail, flip_bits(0, 1), flip_bits(0, 3), flip_bits(0, 7)}
    df = spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long")

    groups = [
        group
        for group in brute_force.cluster_fingerprints(fingerprints)
        if len(group) > 1
    ]
    components_df = connected_components(simhash.links(df, 4), [])
    expected = {value: min(group) for group in groups for value in group}
    assert dict(to_sorted_rows(components_df, "node", "component")) == expected
