"""Imputation of missing player positions within a block of frames.

Each estimate is the sum of three terms: the player's *slot* (usual position), the *mean offset* of
the observed players from their slots, and the player's own *residual*. The residual is interpolated
smoothly between the observations at either end of a gap and decays towards zero in between.
"""

from __future__ import annotations

import numpy as np

from pitchtrace.units import FPS, HALF_PITCH_METRES

SMOOTHING_FRAMES = 25
# Players move mostly independently across the pitch (y), so the mean offset is shrunk as if this
# many extra players had zero offset. Along the pitch (x) they move together.
DAMPING_PLAYERS = (0.0, 3.0)

# Standard deviation of the residual and the length scale of its autocorrelation.
RESIDUAL_STD_METRES = 8.0
RESIDUAL_LENGTH_SCALE_FRAMES = 3 * FPS
# Measurement noise as a fraction of the residual variance.
JITTER = 1e-3
# Number of frames used to estimate a player's heading at either end of a gap.
HEADING_FRAMES = 4
# Correlation cutoff for residuals, and the lookback for the mean offset when no player is observed.
MAX_CORRELATION_FRAMES = 30 * FPS

# Maximum distance, in frames, between an estimate and any frame it depends on.
CONTEXT_FRAMES = MAX_CORRELATION_FRAMES + HEADING_FRAMES + SMOOTHING_FRAMES


def impute_positions(
    frames: np.ndarray,
    observed: np.ndarray,
    slots: np.ndarray,
    totals: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``observed[frame, player, axis]`` with NaNs imputed, and the standard errors in metres.

    If ``observed`` covers only a subset of the players, pass ``totals`` with one row per frame: the
    summed x and y slot offsets and the count, taken over all observed players.
    """
    is_observed = ~np.isnan(observed[:, :, 0])
    if totals is None:
        totals = np.column_stack(
            [np.nansum(observed - slots, axis=1), is_observed.sum(axis=1)]
        )
    expected = slots + _mean_slot_offsets(frames, totals)[:, None]
    player, row = np.nonzero(~is_observed.T)
    residuals, variance_ratio = _interpolate_residuals(
        frames, np.nan_to_num(observed - expected), is_observed, row, player
    )

    positions = observed.copy()
    errors = np.zeros(is_observed.shape)
    bounds = np.array(HALF_PITCH_METRES)
    positions[row, player] = np.clip(expected[row, player] + residuals, -bounds, bounds)
    errors[row, player] = RESIDUAL_STD_METRES * np.sqrt(
        np.maximum(variance_ratio, JITTER)
    )
    return positions, errors


def _mean_slot_offsets(frames: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Average slot offsets over a centred window, using a longer lookback if it has no observations."""
    prefix_sums = np.vstack([np.zeros(3), totals.cumsum(axis=0)])
    window_end_sums = prefix_sums[
        np.searchsorted(frames, frames + SMOOTHING_FRAMES, "right")
    ]
    window_sums, fallback_sums = (
        window_end_sums - prefix_sums[np.searchsorted(frames, frames - lookback)]
        for lookback in (SMOOTHING_FRAMES, MAX_CORRELATION_FRAMES)
    )
    sums = np.where(window_sums[:, 2:] > 0, window_sums, fallback_sums)
    damping = np.multiply(DAMPING_PLAYERS, 2 * SMOOTHING_FRAMES + 1)
    return sums[:, :2] / np.maximum(sums[:, 2:] + damping, 1)


def _interpolate_residuals(
    frames: np.ndarray,
    residuals: np.ndarray,
    is_observed: np.ndarray,
    row: np.ndarray,
    player: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the residuals at the missing positions and their fraction of unexplained variance.

    Each gap is interpolated by Gaussian process regression on two observations at each end.
    """
    index = np.arange(len(frames))[:, None]
    prev_observed = np.maximum.accumulate(np.where(is_observed, index, 0))
    next_observed = np.minimum.accumulate(
        np.where(is_observed, index, len(frames) - 1)[::-1]
    )[::-1]
    is_gap_start = (np.diff(row, prepend=-2) != 1) | (np.diff(player, prepend=-1) != 0)
    gap_id = np.cumsum(is_gap_start) - 1
    gap_player = player[is_gap_start, None]

    start, end = (
        frames[boundary[row[is_gap_start], player[is_gap_start]]]
        for boundary in (prev_observed, next_observed)
    )
    times = np.column_stack([start - HEADING_FRAMES, start, end, end + HEADING_FRAMES])
    anchors = np.minimum(np.searchsorted(frames, times), len(frames) - 1)
    is_valid = (frames[anchors] == times) & is_observed[anchors, gap_player]

    anchor_cov = (
        _matern_kernel(times[:, :, None] - times[:, None])
        * is_valid[:, :, None]
        * is_valid[:, None]
    )
    cross_cov = _matern_kernel(times[gap_id] - frames[row, None]) * is_valid[gap_id]
    weights = np.einsum(
        "nij,nj->ni", np.linalg.inv(anchor_cov + JITTER * np.eye(4))[gap_id], cross_cov
    )
    interpolated = np.einsum(
        "ni,nia->na", weights, residuals[anchors, gap_player][gap_id]
    )
    return interpolated, 1 - np.einsum("ni,ni->n", weights, cross_cov)


def _matern_kernel(lag_frames: np.ndarray) -> np.ndarray:
    """Return the residual's autocorrelation at the given lags, using a Matern 3/2 kernel."""
    lag = np.abs(lag_frames)
    return (
        (1 + lag / RESIDUAL_LENGTH_SCALE_FRAMES)
        * np.exp(-lag / RESIDUAL_LENGTH_SCALE_FRAMES)
        * (lag <= MAX_CORRELATION_FRAMES)
    )
