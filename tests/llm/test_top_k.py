import numpy as np
import pytest

from pitchtrace.llm import top_k
from tests.compare import to_sorted_rows
from tests.llm import brute_force

RNG = np.random.default_rng(3)
CENTRES = RNG.normal(size=(12, 8))
CORPORA = {
    "clusters": CENTRES[RNG.integers(12, size=1500)] + RNG.normal(0, 0.05, (1500, 8)),
    "unequal lengths": RNG.normal(size=(1500, 3)) * RNG.lognormal(0, 2, (1500, 1)),
    "ties": RNG.integers(-1, 2, (1500, 3)).astype(float),
    "beyond doubles": 3e6 + RNG.integers(0, 9, (300, 4)) / 256,
    "fewer than k": RNG.normal(size=(3, 4)),
}


@pytest.mark.parametrize("name", CORPORA)
def test_search_matches_brute_force_across_shards_and_blocks(spark, monkeypatch, name):
    limits = {
        "SHARD_VECTORS": 150,
        "ANNULUS_VECTORS": 8,
        "BLOCK_QUERIES": 12,
        "DIRECTORY_RANGES": 4,
    }
    for limit, value in limits.items():
        monkeypatch.setattr(top_k, limit, value)
    rows = list(enumerate(CORPORA[name].tolist()))
    vectors_df = top_k.quantize_embeddings(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )
    result_df = top_k.PivotIndex.build(vectors_df, sample_size=200).search(
        vectors_df.filter("vec_id % 50 = 0"), 5
    )
    assert to_sorted_rows(result_df) == sorted(
        brute_force.find_nearest_embeddings(rows)
    )


def test_bounds_prune_most_of_a_clustered_corpus(spark):
    rows = list(enumerate(CORPORA["clusters"].tolist()))
    vectors_df = top_k.quantize_embeddings(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )
    directory = top_k.PivotIndex.build(vectors_df).directory
    matrix = np.floor(256 * CORPORA["clusters"])
    fifth_best = np.sort(matrix[:30] @ matrix.T)[:, [-6]]
    assert (
        np.mean(directory.annuli.bounds(matrix[:30], directory.pivots) >= fifth_best)
        < 0.2
    )
