"""Alpha-beta filter for position smoothing, vectorized over multiple runs of frames."""

from __future__ import annotations

import numpy as np

from pitchtrace.units import FPS

# Gains applied to the measurement residual to update the position and (per second) the velocity.
POSITION_GAIN = 0.5
VELOCITY_GAIN = 1.5

# With these gains, a measurement's weight halves every two frames. After this many frames it has
# decayed to 2**-128, far below double precision relative to newer measurements.
MEMORY_FRAMES = 256


def alpha_beta_filter(
    continues_run: np.ndarray, measurements: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate positions and velocities from measurements of shape ``(frames, axes)``.

    The filter resets with zero velocity at the first row and wherever ``continues_run`` is false.
    """
    index = np.arange(len(measurements))
    is_run_start = ~continues_run | (index == 0)
    index_in_run = index - np.maximum.accumulate(index * is_run_start)

    gains = np.array([POSITION_GAIN, VELOCITY_GAIN])
    motion_model = np.array([[1.0, 1 / FPS], [0.0, 1.0]])
    transition = motion_model - np.outer(gains, motion_model[0])

    # The filter is linear: state[t] = transition @ state[t - 1] + gains * measurements[t]. A prefix
    # scan doubles the history covered by each state on every pass, avoiding a loop over frames.
    state = (
        np.where(is_run_start, [[1.0], [0.0]], gains[:, None])[:, :, None]
        * measurements
    )
    span = 1
    while span < min(MEMORY_FRAMES, index_in_run.max() + 1):
        state[:, span:] += np.tensordot(transition, state[:, :-span], 1) * (
            index_in_run[span:, None] >= span
        )
        transition = transition @ transition
        span = span * 2
    return state[0], state[1]
