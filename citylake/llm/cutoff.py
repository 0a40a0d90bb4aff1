"""Where to cut a score so that labelled documents fall on the right side."""

from __future__ import annotations

import numpy as np

GOOD_COST = 5
"""Rejecting one good document is as bad as letting so many bad ones pass."""


def rejection_level(badness: np.ndarray, bad: np.ndarray, documents: np.ndarray | int = 1) -> float:
    """The level between two documents with the least cost of errors; documents above it are rejected.

    Each entry stands for so many ``documents``. Without bad ones the level lies above all.
    """
    order = np.argsort(badness)
    levels, n_bad, n_good = badness[order], (bad * documents)[order], (~bad * documents)[order]
    cost = np.cumsum(n_bad) + GOOD_COST * (n_good.sum() - np.cumsum(n_good))
    cost = np.where(np.diff(levels, append=np.inf) > 1e-9, cost, np.inf)
    best = int(np.argmin(cost))
    return float(levels[best] + levels[best + 1]) / 2 if best + 1 < len(levels) else float(levels[-1]) + 1
