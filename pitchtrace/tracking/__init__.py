"""Tracking transformations shared across jobs: positions, steps, spread, frames and line-ups."""
