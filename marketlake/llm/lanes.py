"""Lock-step automaton runs: many pieces of text advance one symbol at a time together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def lock_step(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Order the pieces longest first, and yield for each step the positions of those still running.

    The pieces that run at a step are always a prefix of the order.
    """
    order = np.argsort(-lengths, kind="stable")
    begin = starts[order]
    running = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
    return order, (begin[:n] + k for k, n in enumerate(running))
