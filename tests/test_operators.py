"""Test the generic operators against brute force, using random rows and very short blocks."""

import random
import statistics
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pitchtrace.operators import fixed_point, neighbours
from pitchtrace.operators.graphs import connected_components, roots
from pitchtrace.operators.hot_keys import HotKeys, counted_copies, expand_copies
from pitchtrace.operators.medians import exact_medians
from pitchtrace.operators.runs import find_run_segments
from pitchtrace.operators.timeline import Timeline
from tests.compare import to_sorted_rows

pytestmark = pytest.mark.usefixtures("tight_limits")


@pytest.fixture
def table(spark):
    def create_df(rows, column_names):
        return spark.createDataFrame(
            pa.table(list(zip(*rows, strict=True)), column_names.split())
        )

    return create_df


@pytest.fixture(scope="module")
def series():
    """Values by key and frame, with a null key, negative frames and gaps longer than a block."""
    rng = random.Random(5)
    frames = [*range(-30, 60), *range(200, 230), 999]
    return {
        (k, f): rng.randrange(100)
        for k in ("a", None)
        for f in frames
        if rng.random() < 0.7
    }


def test_windows_over_blocks_match_windows_over_full_series(table, series):
    timeline = Timeline(["key"], behind=2, ahead=3)
    df = table(
        [(*key_and_frame, value) for key_and_frame, value in series.items()],
        "key frame value",
    )
    windowed_df = timeline.cut(df).withColumns(
        {
            "total": timeline.sum_between("value", -2, 3),
            "later": timeline.value_at("value", 3),
        }
    )
    assert set(
        to_sorted_rows(timeline.trim(windowed_df), "key", "frame", "total", "later")
    ) == {
        (
            k,
            f,
            sum(series.get((k, f + d), 0) for d in range(-2, 4)),
            series.get((k, f + 3)),
        )
        for k, f in series
    }


def test_earlier_rows_are_found_across_empty_blocks(table, series):
    timeline = Timeline(["key"])
    df = table(
        [(*key_and_frame, value) for key_and_frame, value in series.items()],
        "key frame value",
    )
    result_df = timeline.with_earlier_max(timeline.with_previous(df), "value", "record")
    earlier_frames = {
        (k, f): [g for j, g in series if j == k and g < f] for k, f in series
    }
    assert set(
        to_sorted_rows(result_df, "key", "frame", "previous_frame", "record")
    ) == {
        (
            k,
            f,
            max(frames, default=None),
            max((series[k, g] for g in frames), default=None),
        )
        for (k, f), frames in earlier_frames.items()
    }


@pytest.mark.parametrize("max_gap", [1, 3, 20])
def test_runs_are_merged_across_blocks(table, series, max_gap):
    expected = []
    for key, frame in series:
        if expected and expected[-1][0] == key and frame - expected[-1][2] <= max_gap:
            expected[-1][2] = frame
        else:
            expected.append([key, frame, frame])
    segments_df = find_run_segments(
        table(series, "key frame"), ["key"], max_gap=max_gap
    )
    runs_df = segments_df.groupBy("key", "first_frame").agg(F.max("last_frame"))
    assert set(to_sorted_rows(runs_df)) == set(map(tuple, expected))


def test_skew_handling_applies_only_to_hot_keys_including_null(table):
    df = table([(key,) for key in [None] * 4 + ["hot"] * 4 + ["calm"] * 3], "key")
    hot_keys = HotKeys.find(df, ["key"], limit=3)
    counted_df = hot_keys.route(
        df, lambda regular_df: regular_df.withColumn("copies", F.lit(1)), counted_copies
    )
    assert to_sorted_rows(counted_df) == [(None, 4), *[("calm", 1)] * 3, ("hot", 4)]
    assert to_sorted_rows(expand_copies(counted_df), "key") == to_sorted_rows(df)
    assert HotKeys.find(df, ["key"], limit=4).digests is None


def test_medians_from_histograms_are_exact(table):
    rng = random.Random(6)
    groups = {
        size: [round(rng.gauss(0, 3), 1) for _ in range(size)] for size in range(1, 30)
    }
    df = table([(key, x) for key, values in groups.items() for x in values], "key x")
    actual = dict(to_sorted_rows(exact_medians(df, ["key"], ["x"], bin_width=1.0)))
    assert actual == pytest.approx(
        {key: statistics.median(v) for key, v in groups.items()}
    )


def test_long_chain_resolves_to_its_root(table):
    edges_df = table(
        [(0, node, node - 1) for node in range(1, 20)], "graph node parent"
    )
    assert to_sorted_rows(roots(edges_df, ["graph"])) == [
        (0, node, 0, node) for node in range(1, 20)
    ]


def test_connected_components_match_brute_force_set_merging(table):
    rng = random.Random(7)
    edges = [(0, rng.randrange(40), rng.randrange(40)) for _ in range(25)]
    components = defaultdict(set)
    for _, a, b in edges:
        merged = components[a] | components[b] | {a, b}
        components.update(dict.fromkeys(merged, merged))
    result_df = connected_components(table(edges, "graph a b"), ["graph"])
    assert dict(to_sorted_rows(result_df, "node", "component")) == {
        n: min(c) for n, c in components.items()
    }


def test_systems_of_every_size_converge_to_least_fixed_point(table, monkeypatch):
    monkeypatch.setattr(fixed_point, "DENSE_NODES", 3)
    monkeypatch.setattr(fixed_point, "TASK_ROWS", 7)
    sizes = (3, 4, 5)
    # Node 2 has only a self-loop, so any value is a fixed point for it; the least is 0.
    nodes = [(size, node, float(node == 0)) for size in sizes for node in range(size)]
    edges = [
        (size, *edge)
        for size in sizes
        for edge in [(1, 0, 0.5), (0, 1, 1e-4), (2, 2, 1.0)]
    ]
    solution_df = fixed_point.solve_least_fixed_point(
        table(nodes, "system node constant"), table(edges, "system node source weight")
    )
    node_0_value = 1 / (1 - 0.5e-4)
    expected = [
        value
        for size in sizes
        for value in [node_0_value, node_0_value / 2, 0, 0, 0][:size]
    ]
    assert [value for *_, value in to_sorted_rows(solution_df)] == pytest.approx(
        expected, abs=1e-9
    )


def test_large_slowly_mixing_chain_converges(table):
    size = fixed_point.DENSE_NODES + 100
    nodes = [(0, node, 0.001) for node in range(size)]
    edges = [(0, node, (node + 1) % size, 0.999) for node in range(size)]
    solution_df = fixed_point.solve_least_fixed_point(
        table(nodes, "system node constant"), table(edges, "system node source weight")
    )
    assert [value for *_, value in to_sorted_rows(solution_df)] == pytest.approx(
        [1] * size, abs=1e-9
    )


@pytest.mark.parametrize("dimensions", [2, 11])
def test_nearest_neighbours_match_brute_force_on_large_input(
    table, monkeypatch, dimensions
):
    monkeypatch.setattr(neighbours, "TILE_ITEMS", 300)
    vectors = np.random.default_rng(8).normal(size=(3000, dimensions))
    vectors[::3] = vectors[0]
    families = np.arange(len(vectors)) // 10
    items_df = table(
        [(n, n // 10, list(v)) for n, v in enumerate(vectors)], "item family vector"
    )

    expected = []
    for item, vector in enumerate(vectors):
        distances = np.where(
            families == families[item], np.inf, np.linalg.norm(vectors - vector, axis=1)
        )
        expected += [
            (item, *ranked)
            for ranked in enumerate(np.argsort(distances, kind="stable")[:5], 1)
        ]
    assert (
        to_sorted_rows(
            neighbours.nearest_neighbours(items_df, 5), "item", "place", "neighbour"
        )
        == expected
    )
