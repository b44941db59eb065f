"""Vectorized helpers for texts stored in one flat array, where text `i` spans `offsets[i]:offsets[i + 1]`."""

import numpy as np
import pyarrow as pa

# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LANE_BYTES = 8
_LANE_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_LANE_BYTES + 1)], np.uint64
)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 byte buffer and offsets of `texts`, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from a byte buffer and offsets. Inverse of `to_byte_buffer`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of `lengths` with a leading 0."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values)[offsets])


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment, e.g. [0, 1, 0, 1, 2] for lengths [2, 3]."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def find_runs(
    classes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find runs of the same nonzero class within each text, and return their starts, ends and per-text run offsets."""
    is_boundary = np.ones(len(classes) + 1, bool)
    np.not_equal(classes[1:], classes[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    in_run = classes != 0
    starts = np.flatnonzero(is_boundary[:-1] & in_run)
    ends = np.flatnonzero(is_boundary[1:] & in_run) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each `data[start:end]`, reading it in 8-byte lanes."""
    padded = np.concatenate([data, np.zeros(_LANE_BYTES, np.uint8)])
    lane_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_lanes(lane_starts: np.ndarray, span_ends: np.ndarray) -> np.ndarray:
        return mix64(
            lane_view[lane_starts]
            & _LANE_MASKS[np.minimum(span_ends - lane_starts, _LANE_BYTES)]
        )

    lengths = ends - starts
    hashes = hash_lanes(starts, ends) + (lengths + 1).astype(np.uint64) * GOLDEN_GAMMA
    long_spans = np.flatnonzero(lengths > _LANE_BYTES)
    lane_cnts = (lengths[long_spans] - 1) // _LANE_BYTES
    lane_indices = segment_positions(lane_cnts) + 1
    tail_hashes = hash_lanes(
        np.repeat(starts[long_spans], lane_cnts) + lane_indices * _LANE_BYTES,
        np.repeat(ends[long_spans], lane_cnts),
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(tail_hashes + lane_indices.astype(np.uint64) * GOLDEN_GAMMA),
        lengths_to_offsets(lane_cnts)[:-1],
    )
    return mix64(hashes)
