"""Exact Viterbi decoding for texts of any length, vectorised across windows.

Each window is decoded speculatively from an estimate of the previous window's final state. Paths converge within a
few symbols regardless of their initial state, so most estimates are correct and only mispredicted windows are decoded
again (Maleki et al., 2014). Backtracking works the same way. Arrays have time as the first axis and window as the last.
"""

from collections.abc import Callable, Iterable
from functools import partial

import numpy as np

# Scores are fixed point (units of 1 / SCALE), so states compare exactly. A tag is packed into the low bits.
SCALE = 1 << 8
_TAG_BITS = 4
_TAG_MASK = (1 << _TAG_BITS) - 1
_IMPOSSIBLE_SCORE = -1 << 29

# Number of trailing symbols used to estimate a window's final state.
_WARMUP_STEPS = 24


def viterbi_decode(
    score_batches: Iterable[np.ndarray],
    transitions: np.ndarray,
    is_continuation: np.ndarray,
) -> np.ndarray:
    """Return the concatenated tags of all windows, following each text's best path starting from tag 0.

    Scores for consecutive windows arrive in batches of shape (time, tag, window), held in memory one at a time.
    `is_continuation` flags the windows that belong to the same text as the previous window.
    """
    tags = np.arange(len(transitions), dtype=np.int32)[:, None]
    forward = partial(_forward, _to_fixed_point(transitions) | tags)
    ends = initial_state = np.sign(tags) * _IMPOSSIBLE_SCORE

    pointers, last_tags, remaining_flags = [], [], is_continuation
    for scores in map(_to_fixed_point, score_batches):
        is_joined, remaining_flags = np.split(remaining_flags, [scores.shape[2]])
        propagate_forward = partial(
            _propagate_boundary_states, ends[:, -1], is_joined, initial_state
        )
        _, estimated_ends = forward(scores[-_WARMUP_STEPS:], np.zeros_like(scores[0]))
        batch_pointers, ends = _run_until_converged(
            forward, scores, propagate_forward(estimated_ends), propagate_forward
        )
        pointers.append(batch_pointers)
        last_tags.append(ends.argmax(axis=0))
    pointers, last_tags = np.concatenate(pointers, axis=2), np.concatenate(last_tags)

    def propagate_backward(prev_tags: np.ndarray) -> np.ndarray:
        return np.where(
            np.append(is_continuation[1:], False), np.roll(prev_tags, -1), last_tags
        )

    return _run_until_converged(_backtrack, pointers, last_tags, propagate_backward)[
        0
    ].T.ravel()


def _to_fixed_point(scores: np.ndarray) -> np.ndarray:
    return np.rint(scores * SCALE).astype(np.int32) << _TAG_BITS


def _propagate_boundary_states(
    carried: np.ndarray, is_joined: np.ndarray, opening: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    return np.where(is_joined, np.column_stack([carried, ends[:, :-1]]), opening)


def _run_until_converged(
    run_pass: Callable, windows: np.ndarray, starts: np.ndarray, propagate: Callable
) -> tuple:
    """Run all windows from estimated `starts`, then rerun those whose propagated start state changed until none do."""
    results, ends = run_pass(windows, starts)
    while True:
        prev_starts, starts = starts, propagate(ends)
        stale = np.flatnonzero(np.atleast_2d(starts != prev_starts).any(axis=0))
        if not len(stale):
            return results, ends
        results[..., stale], ends[..., stale] = run_pass(
            windows.take(stale, axis=-1), starts.take(stale, axis=-1)
        )


def _forward(
    moves: np.ndarray, scores: np.ndarray, best: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the backpointers for each time step and tag, and each tag's final score relative to the best."""
    packed_scores = np.empty_like(scores)
    for t in range(len(scores)):
        np.maximum.reduce(best[:, None] + moves[..., None], out=packed_scores[t])
        best = (packed_scores[t] & ~_TAG_MASK) + scores[t]
    return packed_scores.astype(np.uint8) & _TAG_MASK, best - best.max(axis=0)


def _backtrack(
    pointers: np.ndarray, current: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Follow backpointers from the final tags in `current`, returning each path and the tag that precedes it."""
    tags = np.empty_like(pointers[:, 0])
    window_indices = np.arange(len(current))
    for t in reversed(range(len(pointers))):
        tags[t] = current
        current = pointers[t, current, window_indices]
    return tags, current
