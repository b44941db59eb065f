"""Similarity digests from statistically improbable features (Roussev, 2010).

Every 64-byte window of a text is ranked by the rarity of its entropy. A window that ranks rarest in enough sliding
popularity windows is selected as a feature. Features are hashed into a chain of Bloom filters, and the similarity
of two texts measures how far the overlap of their filters exceeds what is expected by chance.

A fingerprint is serialized as `<feature count>:<Base64-encoded filters>`.
"""

import base64
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from clickmart.llm.arrays import (
    GOLDEN_GAMMA,
    to_byte_buffer,
    hash_spans,
    lengths_to_offsets,
    segment_positions,
)
from clickmart.llm.batches import whole_text, with_arrow_columns

WINDOW_BYTES = 64
POPULARITY_WINDOW = 64
MIN_POPULARITY = 16

_ADDRESS_BITS = 11
_FILTER_BITS = 1 << _ADDRESS_BITS
_FILTER_BYTES = _FILTER_BITS // 8
_FEATURES_PER_FILTER = 160
_BITS_PER_FEATURE = 5

# Entropy is scaled so that a window's maximum is 1000. Prose has about 4 bits per byte out of a possible 6.
# Windows outside the informative range are padding or tables, which unrelated texts share.
_MAX_ENTROPY = 1000
_TYPICAL_ENTROPY = 667
_INFORMATIVE_ENTROPIES = range(101, 991)
_INVALID_WINDOW = _MAX_ENTROPY + 1

# A byte value that occurs c times lowers a window's entropy by c * log2(c). Fixed-point values keep running sums exact.
_PRECISION_BITS = 8
_ENTROPY_TERMS = np.arange(WINDOW_BYTES + 1) * np.log2(
    np.arange(WINDOW_BYTES + 1).clip(1)
)
_ENTROPY_TERM_DELTAS = np.diff(
    np.rint(_ENTROPY_TERMS / _ENTROPY_TERMS[-1] * (_MAX_ENTROPY << _PRECISION_BITS))
).astype(np.int32)

# Texts are processed in blocks that fit in the CPU cache. A position within a block fits in _POSITION_BITS bits.
_BLOCK = 1 << 16
_POSITION_BITS = 17
_FILTER_PAIRS_AT_ONCE = 1 << 11


def add_fingerprints(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add a `fingerprint` column computed over the full text, with one 256-byte Bloom filter per roughly 8 KB.

    Fingerprints depend only on the text, so they can be stored and compared across runs. A text shorter than one
    window is hashed as a single feature, and null is treated as an empty string.
    """
    return with_arrow_columns(
        docs,
        [whole_text(text)],
        lambda texts: [compute_fingerprints(texts)],
        "fingerprint string",
    )


def compare_fingerprints(pairs: DataFrame, left: str, right: str) -> DataFrame:
    """Add a `likeness` column with the similarity of two fingerprint columns, or null if either is null."""

    def compare_batch(*columns: pa.Array) -> list[pa.Array]:
        fingerprints = np.array([column.tolist() for column in columns], object)
        has_both = fingerprints.astype(bool).all(axis=0)
        similarities = np.zeros(fingerprints.shape[1])
        similarities[has_both] = compute_similarities(*fingerprints[:, has_both])
        return [pa.array(similarities, mask=~has_both)]

    return with_arrow_columns(
        pairs, [col(left), col(right)], compare_batch, "likeness double"
    )


def compare_texts(
    df: DataFrame, other_cols: Sequence[str], text: str = "text"
) -> DataFrame:
    """Add `fingerprint`, plus `<col>_fingerprint` and the similarity `near_<col>` for each of `other_cols`, in one pass."""

    def compare_batch(*columns: pa.Array) -> list[np.ndarray]:
        texts = pa.concat_arrays(columns).dictionary_encode()
        fingerprints = np.array(compute_fingerprints(texts.dictionary), object)[
            texts.indices.to_numpy()
        ].reshape(len(columns), -1)
        return [
            *fingerprints,
            *(
                compute_similarities(fingerprints[0], other)
                for other in fingerprints[1:]
            ),
        ]

    output_fields = [
        *(f"{name}_fingerprint string" for name in other_cols),
        *(f"near_{name} double" for name in other_cols),
    ]
    inputs = [whole_text(name) for name in (text, *other_cols)]
    return with_arrow_columns(
        df, inputs, compare_batch, ", ".join(["fingerprint string", *output_fields])
    )


def compute_fingerprints(texts: pa.Array) -> list[str]:
    data, offsets = to_byte_buffer(texts)
    starts = select_feature_offsets(data, offsets)
    short_texts = np.flatnonzero(np.diff(offsets) < WINDOW_BYTES)
    text_indices = np.append(np.searchsorted(offsets, starts, "right") - 1, short_texts)
    hashes = hash_spans(
        data,
        np.append(starts, offsets[short_texts]),
        np.append(starts + WINDOW_BYTES, offsets[short_texts + 1]),
    )

    unique_indices = np.flatnonzero(
        ~pd.Index(hashes + text_indices.astype(np.uint64) * GOLDEN_GAMMA).duplicated()
    )
    unique_indices = unique_indices[
        np.argsort(text_indices[unique_indices], kind="stable")
    ]
    text_indices = text_indices[unique_indices]
    hashes = hashes[unique_indices].view(np.int64)

    feature_cnts = np.bincount(text_indices, minlength=len(texts))
    filter_offsets = lengths_to_offsets(-(-feature_cnts // _FEATURES_PER_FILTER))
    filter_indices = (
        filter_offsets[text_indices]
        + segment_positions(feature_cnts) // _FEATURES_PER_FILTER
    )
    bits = np.zeros((filter_offsets[-1], _FILTER_BITS), bool)
    for bit_index in range(_BITS_PER_FEATURE):
        bits[filter_indices, (hashes >> bit_index * _ADDRESS_BITS) % _FILTER_BITS] = (
            True
        )
    chains = np.split(np.packbits(bits), filter_offsets[1:-1] * _FILTER_BYTES)
    return [
        f"{feature_cnt}:{base64.b64encode(chain).decode()}"
        for feature_cnt, chain in zip(feature_cnts, chains)
    ]


def compute_similarities(
    left_fingerprints: Sequence[str], right_fingerprints: Sequence[str]
) -> np.ndarray:
    """Estimate the fraction of features shared by each pair of fingerprints: 1 if identical, 0 if unrelated.

    Insertions shift features along the chain, so each filter is scored against the other chain's best adjacent pair.
    """
    if not len(left_fingerprints):
        return np.zeros(0)
    filters, feature_cnts, offsets = _decode_bloom_filters(
        [*left_fingerprints, *right_fingerprints]
    )
    bit_cnts = _bit_counts(filters)
    chain_lengths = np.diff(offsets)
    other_chains = np.repeat(
        np.roll(np.arange(len(chain_lengths)), len(left_fingerprints)), chain_lengths
    )
    other_starts = offsets[other_chains]
    other_cnts = chain_lengths[other_chains]

    best_scores = np.zeros(len(filters))
    block_ids = lengths_to_offsets(other_cnts)[:-1] // _FILTER_PAIRS_AT_ONCE
    for block in np.split(
        np.arange(len(filters)), np.flatnonzero(np.diff(block_ids)) + 1
    ):
        filter_indices = np.repeat(block, other_cnts[block])
        positions = segment_positions(other_cnts[block])
        other_indices = other_starts[filter_indices] + positions
        common_bits = filters.take(filter_indices, axis=0)
        common_bits &= filters.take(other_indices, axis=0)
        scores = _overlap_scores(
            _bit_counts(common_bits), bit_cnts[filter_indices], bit_cnts[other_indices]
        )
        scores[1:] += scores[:-1] * (positions[1:] > 0)
        best_scores[block] = np.maximum.reduceat(scores, np.flatnonzero(positions == 0))

    def sum_per_pair(filter_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(filter_values, offsets[:-1]).reshape(2, -1).sum(axis=0)

    return sum_per_pair(best_scores.clip(max=1) * feature_cnts) / sum_per_pair(
        feature_cnts
    )


def select_feature_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of windows that rank rarest (leftmost on ties) in at least `MIN_POPULARITY` popularity windows."""
    margin = POPULARITY_WINDOW - 1
    padded = np.full(len(data) + 2 * margin, _INVALID_WINDOW, np.int16)
    ranks = padded[margin:]
    rarity_ranks = rank_entropies()
    for start in range(0, len(data) - WINDOW_BYTES + 1, _BLOCK):
        entropies = window_entropies(data[start : start + _BLOCK + WINDOW_BYTES - 1])
        ranks[start : start + len(entropies)] = rarity_ranks.take(entropies)
    tail_lengths = np.minimum(np.diff(offsets), WINDOW_BYTES - 1)
    ranks[
        np.repeat(offsets[1:] - tail_lengths, tail_lengths)
        + segment_positions(tail_lengths)
    ] = _INVALID_WINDOW

    feature_offsets = [np.zeros(0, np.int64)]
    for start in range(0, len(data), _BLOCK):
        block = padded[start : start + _BLOCK + 2 * margin]
        rolling_min = block.astype(np.int32) << _POSITION_BITS | np.arange(
            len(block), dtype=np.int32
        )
        for width in (1 << exponent for exponent in range(margin.bit_length())):
            rolling_min = np.minimum(rolling_min[:-width], rolling_min[width:])
        run_starts = np.flatnonzero(
            np.append(True, rolling_min[1:] != rolling_min[:-1])
        )
        candidates = rolling_min[
            run_starts[np.diff(run_starts, append=len(rolling_min)) >= MIN_POPULARITY]
        ].astype(np.int64)
        positions = (
            candidates[candidates >> _POSITION_BITS != _INVALID_WINDOW]
            % (1 << _POSITION_BITS)
            - margin
        )
        feature_offsets.append(
            start + positions[(positions >= 0) & (positions < _BLOCK)]
        )
    return np.concatenate(feature_offsets)


def rank_entropies() -> np.ndarray:
    """Rank entropy values by rarity, where rank 0 is the informative value furthest from that of typical prose."""
    entropies = np.arange(_MAX_ENTROPY + 1)
    rarity = np.where(
        np.isin(entropies, _INFORMATIVE_ENTROPIES),
        abs(entropies - _TYPICAL_ENTROPY),
        -1,
    )
    return np.argsort(np.argsort(-rarity, kind="stable")).astype(np.int16)


def window_entropies(data: np.ndarray) -> np.ndarray:
    """Compute the entropy of each sliding window incrementally, from the bytes entering and leaving it."""
    matches_before, matches_after = np.zeros((2, len(data)), np.uint8)
    for distance in range(1, WINDOW_BYTES):
        is_equal = (data[distance:] == data[:-distance]).view(np.uint8)
        matches_before[distance:] += is_equal
        matches_after[:-distance] += is_equal
    deltas = _ENTROPY_TERM_DELTAS.take(matches_before)
    deltas[WINDOW_BYTES:] -= _ENTROPY_TERM_DELTAS.take(matches_after[:-WINDOW_BYTES])
    return _MAX_ENTROPY - (
        np.cumsum(deltas, dtype=np.int32)[WINDOW_BYTES - 1 :] >> _PRECISION_BITS
    )


def _decode_bloom_filters(
    fingerprints: list[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all Bloom filters as rows of 64-bit words, their feature counts, and the per-fingerprint filter offsets."""
    feature_totals, chains = zip(
        *(fingerprint.split(":") for fingerprint in fingerprints)
    )
    feature_totals = np.array(feature_totals, np.int64)
    chain_lengths = -(-feature_totals // _FEATURES_PER_FILTER)
    remaining = (
        np.repeat(feature_totals, chain_lengths)
        - segment_positions(chain_lengths) * _FEATURES_PER_FILTER
    )
    filters = np.frombuffer(b"".join(map(base64.b64decode, chains)), np.uint64)
    filters = filters.reshape(len(remaining), _FILTER_BITS // 64)
    return (
        filters,
        remaining.clip(max=_FEATURES_PER_FILTER),
        lengths_to_offsets(chain_lengths),
    )


def _bit_counts(filters: np.ndarray) -> np.ndarray:
    return np.bitwise_count(filters).sum(axis=1, dtype=np.int16)


def _overlap_scores(
    overlaps: np.ndarray, bit_cnts: np.ndarray, other_bit_cnts: np.ndarray
) -> np.ndarray:
    """Score filter overlap from 0 (three standard deviations above chance) to 1 (all of the first filter's set bits)."""
    density = other_bit_cnts / _FILTER_BITS
    threshold = bit_cnts * density + 3 * np.sqrt(bit_cnts * density * (1 - density))
    return np.divide(
        overlaps - threshold,
        bit_cnts - threshold,
        out=np.zeros(len(threshold)),
        where=overlaps > threshold,
    )
