from random import Random

import pytest

from pitchtrace.llm import decontamination
from pitchtrace.llm.decontamination import find_contamination
from tests.compare import to_sorted_rows


@pytest.fixture
def items(documents):
    return lambda *texts: documents(*texts).withColumnRenamed("doc_id", "item_id")


def test_matches_only_complete_ngrams(documents, items):
    result_df = find_contamination(
        documents("A, b; c d e", "b c d", "x a b c", "a b c d x b c d e"),
        items("a b c d e"),
        4,
    )
    assert to_sorted_rows(result_df, "doc_id", "n_words", "n_hit", "item_ids") == [
        (0, 5, 5, ["0"]),
        (1, 3, 0, []),
        (2, 4, 0, []),
        (3, 9, 8, ["0"]),
    ]


@pytest.mark.parametrize("changed_words", [0, 1, 2])
def test_finds_all_matches_with_saturated_filter_and_broadcast_disabled(
    documents, items, monkeypatch, changed_words
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_CELLS", 1)
    monkeypatch.setattr("pitchtrace.operators.joins.BROADCAST_ROWS", 0)
    rng = Random(2)
    texts = [rng.choices("ab", k=rng.randrange(80)) for _ in range(40)]
    item = rng.choices("ab", k=14)

    def matches_item(words):
        distances = (
            sum(a != b for a, b in zip(words, item[i:], strict=False)) for i in range(5)
        )
        return min(distances) <= changed_words

    result_df = find_contamination(
        documents(*map(" ".join, texts)), items(" ".join(item)), 10, changed_words
    )
    starts = [
        [hit["start"] for hit in hits]
        for _, hits in to_sorted_rows(result_df, "doc_id", "hits")
    ]
    assert starts == [
        [i for i in range(len(t) - 9) if matches_item(t[i : i + 10])] for t in texts
    ]
    assert any(starts)
