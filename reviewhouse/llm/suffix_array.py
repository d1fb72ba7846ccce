"""Suffix arrays by doubling: suffixes in the order of their first bytes give the order of twice as many."""

from __future__ import annotations

import numpy as np

FIRST = 7  # bytes, and the end of the text as one more value, that fit one number


def _ranked(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of the values in ascending order, and the rank of each; equal ones share it."""
    order = np.argsort(values)
    ascending = values[order]
    rank = np.zeros(len(values), np.int64)
    rank[order[1:]] = np.cumsum(ascending[1:] != ascending[:-1])
    return order, rank


def sorted_suffixes(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all suffixes in the order of their first ``depth`` bytes, and the rank of the suffix at each place.

    Suffixes with the same first ``depth`` bytes stand side by side and share their rank. The number of sorts
    grows with the logarithm of ``depth`` alone.
    """
    n, width = len(text), min(FIRST, depth)
    padded = np.concatenate([text.astype(np.int64) + 1, np.zeros(FIRST, np.int64)])
    value = np.zeros(n, np.int64)
    for i in range(width):
        value = value << 9 | padded[i : i + n]
    order, rank = _ranked(value)
    while width < depth and n and rank[order[-1]] < n - 1:
        step = min(width, depth - width)
        after = np.zeros(n, np.int64)
        after[: max(n - step, 0)] = rank[step:] + 1
        order, rank = _ranked(rank * (n + 1) + after)
        width += step
    return order, rank


def suffix_array(text: bytes) -> list[int]:
    """Starts of all suffixes of ``text`` in the order of the suffixes."""
    return sorted_suffixes(np.frombuffer(text, np.uint8), len(text))[0].tolist()
