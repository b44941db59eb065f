"""Vectorized byte-pair encoding (BPE) merges, applied to a batch of words in rounds over flat arrays."""

import numpy as np
import pandas as pd

from clickmart.llm.arrays import lengths_to_offsets

_NO_RANK = np.iinfo(np.int32).max


class MergeTable:
    """BPE merge rules mapping symbol pairs to pieces. Lower ranks merge first, with ties broken left to right."""

    def __init__(self, ids: dict[str, int], ranks: np.ndarray):
        rules = [
            (ids[piece[:split]], ids[piece[split:]], piece_id)
            for piece, piece_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        ]
        left, right, pieces = np.array(rules, np.int64).reshape(-1, 3).T
        self._pairs = pd.Index(left << 32 | right)
        # Looking up a pair with no merge rule returns -1, which indexes the sentinel appended to both arrays.
        self._pieces = np.append(pieces, -1).astype(np.int32)
        self._ranks = np.append(ranks, _NO_RANK).astype(np.int32)
        self._reach = 2 * max(map(len, ids))

    def merge(self, symbols: np.ndarray, is_word_start: np.ndarray) -> np.ndarray:
        """Apply BPE merges to each word. Each piece is stored at its first symbol's position, followed by -1 padding.

        Each round finds the lowest pair rank per word with a segmented minimum, merges the leftmost such pairs in
        all words at once, and compacts the arrays to the symbols of unfinished words.
        """
        result = np.full(len(symbols), -1, np.int32)
        input_positions = np.arange(len(symbols), dtype=np.int32)
        symbols = symbols.astype(np.int32)
        ranks = self._pair_ranks(symbols, is_word_start, input_positions)
        while len(symbols):
            word_starts = np.flatnonzero(is_word_start)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, word_starts),
                np.diff(word_starts, append=len(symbols)),
            )
            is_active = min_ranks != _NO_RANK
            finished = np.flatnonzero(~is_active)
            result[input_positions[finished]] = symbols[finished]

            merge_positions = self._simultaneous(
                np.flatnonzero((ranks == min_ranks) & is_active), symbols, is_word_start
            )
            symbols[merge_positions] = self._join(
                symbols[merge_positions], symbols[merge_positions + 1]
            )
            ranks[merge_positions] = -1
            is_active[merge_positions + 1] = False
            active = np.flatnonzero(is_active)
            symbols = symbols[active]
            ranks = ranks[active]
            input_positions = input_positions[active]
            is_word_start = is_word_start[active]

            merged = np.flatnonzero(ranks < 0)
            changed = np.concatenate([merged, merged[~is_word_start[merged]] - 1])
            ranks[changed] = self._pair_ranks(symbols, is_word_start, changed)
        return result

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pieces[
            self._pairs.get_indexer(left.astype(np.int64) << 32 | right)
        ]

    def _pair_ranks(
        self, symbols: np.ndarray, is_word_start: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        ranks = self._ranks[
            self._join(symbols[positions], symbols.take(positions + 1, mode="wrap"))
        ]
        return np.where(is_word_start.take(positions + 1, mode="wrap"), _NO_RANK, ranks)

    def _simultaneous(
        self, positions: np.ndarray, symbols: np.ndarray, is_word_start: np.ndarray
    ) -> np.ndarray:
        """Select the lowest-rank pairs that can merge in parallel with the same result as merging left to right.

        A merge can cascade: the new piece may merge with its neighbours before the next pair is processed. Later pairs
        are then deferred, unless separated by a gap that no two pieces can span. Overlapping pairs are taken alternately.
        """
        gaps = np.diff(positions, prepend=-self._reach - 1)
        word_ids = np.cumsum(is_word_start, dtype=np.int32)[positions]
        is_chain_start = (gaps > self._reach) | (np.diff(word_ids, prepend=0) > 0)
        in_chain = ~(is_chain_start & np.roll(is_chain_start, -1))
        isolated = positions[~in_chain]
        positions = positions[in_chain]
        gaps = gaps[in_chain]
        is_chain_start = is_chain_start[in_chain]

        is_disjoint = (
            positions - np.maximum.accumulate(np.where(gaps > 1, positions, 0))
        ) % 2 == 0
        positions = positions[is_disjoint]
        is_chain_start = is_chain_start[is_disjoint]
        pieces = self._join(symbols[positions], symbols[positions + 1])
        left = np.where(
            np.diff(positions, prepend=-3) == 2,
            np.roll(pieces, 1),
            symbols[positions - 1],
        )
        right = symbols.take(positions + 2, mode="wrap")
        next_ranks = np.minimum(
            self._ranks[self._join(left, pieces)],
            self._ranks[self._join(pieces, right)],
        )
        prior_cascades = lengths_to_offsets(next_ranks <= self._ranks[pieces])[:-1]
        is_safe = prior_cascades == np.maximum.accumulate(
            np.where(is_chain_start, prior_cascades, 0)
        )
        return np.concatenate([isolated, positions[is_safe]])
