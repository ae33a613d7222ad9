"""Check the vectorised helpers against reference loops and known trajectories."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchtrace.functions import gap_filling
from pitchtrace.functions.smoothing import alpha_beta_filter

# Tuples of (frames since the previous measurement, measured position in metres).
MOVES = st.tuples(st.sampled_from([1, 1, 1, 2, 9]), st.floats(-100, 100))


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(MOVES, min_size=1), st.integers(0, 600))
def test_alpha_beta_filter_matches_reference_loop(moves, tail_length):
    moves = [*moves, *((1, frame % 17) for frame in range(tail_length))]
    expected = []
    for gap, measured in moves:
        if gap > 1 or not expected:
            expected.append((measured, 0.0))
            continue
        position, velocity = expected[-1]
        predicted = position + 0.1 * velocity
        residual = measured - predicted
        expected.append((predicted + 0.5 * residual, velocity + 1.5 * residual))

    gaps, measurements = np.array(moves, float).T
    actual = np.hstack(alpha_beta_filter(gaps == 1, measurements[:, None]))
    assert np.allclose(actual, expected, rtol=0, atol=1e-9)


def test_imputation_follows_trajectory_and_uncertainty_peaks_mid_gap():
    frames = np.arange(200)
    truth = np.zeros((len(frames), 20, 2))
    truth[:, 0] = np.column_stack([8 * np.sin(frames / 30), 8 * np.cos(frames / 30)])
    observed = truth.copy()
    observed[90:111, 0] = np.nan

    positions, errors = gap_filling.impute_positions(
        frames, observed, np.zeros((20, 2))
    )
    assert np.abs(positions - truth).max() < 0.3
    assert errors[:, 0].argmax() == 100 and not errors[:, 1:].any()


def test_unobserved_player_is_imputed_from_team_offset():
    formation = np.array([[-30.0, 0.0], [0.0, 10.0], [0.0, -10.0]])
    observed = np.tile(formation + [12, 0], (60, 1, 1))
    observed[:, 0] = np.nan
    positions, errors = gap_filling.impute_positions(np.arange(60), observed, formation)
    assert np.allclose(positions[:, 0], [-18, 0])
    assert np.allclose(errors[:, 0], gap_filling.RESIDUAL_STD_METRES)
