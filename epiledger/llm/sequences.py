"""Vectorised token sequence helpers shared by the two suffix-array operators."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def token_hashes(tokens: Sequence[bytes]) -> np.ndarray:
    """Return an unsigned 64-bit hash of each token, deterministic across tasks."""
    return np.fromiter(map(xxh3_64_intdigest, tokens), np.uint64, len(tokens))


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a signed 64-bit hash of each sliding window of ``window_size`` tokens."""
    if len(hashes) < window_size:
        return np.empty(0, np.int64)
    return np.correlate(hashes, np.full(window_size, _HASH_BASE).cumprod()).view(
        np.int64
    )


def spread(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return each token's maximum value over the windows of ``window_size`` tokens that cover it.

    ``values[i]`` is the value of the window that starts at token ``i``.
    """
    rolling_max, width = values.copy(), 1
    while width < window_size:
        step = min(width, window_size - width)
        rolling_max[step:] = np.maximum(rolling_max[step:], rolling_max[:-step])
        width += step
    return rolling_max


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]
