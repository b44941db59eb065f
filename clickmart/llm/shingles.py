"""Compute each text's set of word shingles as 64-bit hashes."""

import numpy as np
import pyarrow as pa

from clickmart.llm.arrays import (
    GOLDEN_GAMMA,
    to_byte_buffer,
    hash_spans,
    mix64,
    lengths_to_offsets,
    segment_positions,
    find_runs,
    translate,
)

_LOWERCASE_TABLE = bytes(range(256)).lower()
_IS_WORD_BYTE = bytes(not bytes([byte]).isspace() for byte in range(256))


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, distinct shingle hashes, and the per-text offsets into it.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. A text with fewer than `shingle_words`
    words yields a single shingle of all its words, and a text with no words yields none.
    """
    data, offsets = to_byte_buffer(texts)
    starts, ends, word_offsets = find_runs(translate(data, _IS_WORD_BYTE), offsets)
    word_hashes = hash_spans(translate(data, _LOWERCASE_TABLE), starts, ends)

    # Zero-pad the end of each text so that short texts still fill one shingle.
    padding = shingle_words - 1
    word_hashes = np.insert(word_hashes, np.repeat(word_offsets[1:], padding), 0)
    window_hashes = np.zeros(len(word_hashes) - padding, np.uint64)
    for word_idx in range(shingle_words):
        window_hashes *= GOLDEN_GAMMA
        window_hashes += word_hashes[word_idx : word_idx + len(window_hashes)]

    word_cnts = np.diff(word_offsets)
    shingle_cnts = np.maximum(word_cnts - padding, word_cnts > 0)
    text_starts = word_offsets[:-1] + padding * np.arange(len(texts))
    shingles = mix64(
        window_hashes[
            np.repeat(text_starts, shingle_cnts) + segment_positions(shingle_cnts)
        ]
    )
    offsets = lengths_to_offsets(shingle_cnts)

    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], lengths_to_offsets(is_first)[offsets]
