import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pitchtrace.llm.substring_dedup import deduplicate_substrings
from pitchtrace.llm.suffix_sort import sort_suffixes
from tests.compare import to_sorted_rows

# Texts made of a few repeated blocks have many suffixes with long common prefixes.
BLOCKS = [b"\x00", b"\xff", b"a", b"ab" * 9, b"the same twenty bytes", b"\x80" * 30]


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from(BLOCKS), max_size=60),
    st.integers(1, 70),
    st.integers(1, 4),
)
def test_suffix_sort_matches_naive_sort(blocks, depth, n_groups):
    data = b"".join(blocks) + b"z" * depth
    starts = np.random.default_rng(0).permutation(len(data) - depth + 1)
    groups = np.array_split(starts, n_groups)
    sizes = np.array(list(map(len, groups)))
    suffixes, tied = sort_suffixes(np.frombuffer(data, np.uint8), starts, sizes, depth)

    expected = sorted(
        (n, data[i : i + depth]) for n, group in enumerate(groups) for i in group
    )
    assert sorted(suffixes) == sorted(starts)
    assert [data[i : i + depth] for i in suffixes] == [text for _, text in expected]
    assert tied.tolist() == [
        n > 0 and key == expected[n - 1] for n, key in enumerate(expected)
    ]


def test_overlapping_duplicates_merge_without_crossing_document_boundaries(documents):
    result_df = deduplicate_substrings(
        documents("abcd", "cdef", "-abcdef-", "ab", "cd", "xyxyxyxy"), window=4
    )
    assert to_sorted_rows(result_df, "doc_id", "kept", "removed") == [
        (0, b"abcd", []),
        (1, b"cdef", []),
        (2, b"--", [{"start": 1, "end": 7}]),
        (3, b"ab", []),
        (4, b"cd", []),
        (5, b"xyxyxyxy", []),
    ]
