import zlib

import numpy as np
import pytest

from pitchtrace.llm import quality, reports
from tests.compare import to_sorted_rows, run_duckdb


def test_ftrl_updates_match_formula_and_weak_features_stay_zero():
    learner = quality.Ftrl(alpha=1, beta=1, l1=0.1, l2=0.5, epochs=1)
    example = np.array([0, 1]), np.array([1.0, 0.01]), 1.0
    assert learner.fit([example], 3).tolist() == pytest.approx([0.4 / 2, 0, 0])

    gradient = 1 / (1 + np.exp(-0.2)) - 1
    gradient_norm = np.hypot(0.5, gradient)
    z = -0.5 + gradient - (gradient_norm - 0.5) * 0.2
    assert learner.fit([example] * 2, 3).tolist() == pytest.approx(
        [(-z - 0.1) / (1.5 + gradient_norm), 0, 0]
    )


@pytest.mark.parametrize("shard_bytes", [quality.SHARD_BYTES, 150_000])
def test_classifies_held_out_documents_accurately(
    spark, sample, monkeypatch, shard_bytes
):
    monkeypatch.setattr(quality, "SHARD_BYTES", shard_bytes)
    accuracy_sql = """
        SELECT quality, avg((predicted = quality)::INT)
        FROM scores JOIN labels USING (doc_id) WHERE held_out GROUP BY quality"""
    accuracy_by_label = dict(
        to_sorted_rows(
            run_duckdb(
                accuracy_sql, sample, scores=reports.quality_scores(spark, sample)
            )
        )
    )
    assert accuracy_by_label[0] >= 0.9 and accuracy_by_label[1] >= 0.98


def test_empty_training_set_yields_neutral_scores(spark, documents):
    corpus_df = documents("some text", None)
    model = quality.QualityModel.fit(
        corpus_df, spark.createDataFrame([], "doc_id long, label int")
    )
    assert to_sorted_rows(model.score(corpus_df), "score") == [(0.5,), (0.5,)]
