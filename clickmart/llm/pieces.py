"""Encode text to token ids and decode it back with a SentencePiece BPE model.

The `sentencepiece` library is only used to load the model. Workers encode and decode with array operations.
"""

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce
from sentencepiece import SentencePieceProcessor

from clickmart.llm.arrays import (
    from_byte_buffer,
    build_list_array,
    to_byte_buffer,
    lengths_to_offsets,
    segment_positions,
)
from clickmart.llm.batches import whole_text, with_arrow_columns
from clickmart.llm.merge_rounds import MergeTable
from clickmart.llm.tables import resolve_vocabulary_path

# The character SentencePiece uses to represent a space.
_SPACE_MARKER = "▁"
_NUM_CODE_POINTS = 0x110000


def encode_pieces(
    docs: DataFrame,
    model: str | os.PathLike | None = None,
    round_trip: bool = False,
    text: str = "text",
) -> DataFrame:
    """Add an `ids` column with the token ids SentencePiece produces for each full text, without BOS or EOS ids.

    With `round_trip`, also add `decoded`, the text that those ids decode to. Null and empty texts have no ids.
    Rows are encoded independently, so duplicate rows get identical ids.
    """
    codec = load_codec(model)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = codec.encode(texts)
        return [ids, codec.decode(ids)] if round_trip else [ids]

    schema = "ids array<int>, decoded string" if round_trip else "ids array<int>"
    return with_arrow_columns(docs, [whole_text(text)], encode_batch, schema)


def decode_pieces(
    df: DataFrame, model: str | os.PathLike | None = None, ids: str = "ids"
) -> DataFrame:
    """Add a `decoded` column with the text for each list of token ids.

    A null list is treated as empty, and null ids and control ids produce no text. Out-of-vocabulary ids decode as
    the unknown piece, and each byte piece that is not part of a valid character becomes U+FFFD.
    """
    codec = load_codec(model)
    non_null_ids = coalesce(array_compact(ids), array()).cast("array<bigint>")
    return with_arrow_columns(
        df, [non_null_ids], lambda id_lists: [codec.decode(id_lists)], "decoded string"
    )


def load_codec(model: str | os.PathLike | None = None) -> "PieceCodec":
    """Load a BPE model, which must use byte fallback and apply no normalisation other than prepending a space."""
    processor = SentencePieceProcessor(
        model_file=str(resolve_vocabulary_path(model, "piece_bpe_32k.model"))
    )
    all_ids = range(processor.get_piece_size())
    byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    reserved_ids = {
        *byte_ids,
        processor.unk_id(),
        *filter(processor.is_control, all_ids),
    }
    ids = {
        processor.id_to_piece(i).replace(_SPACE_MARKER, " "): i
        for i in all_ids
        if i not in reserved_ids
    }
    scores = np.array([processor.get_score(i) for i in all_ids])
    codec = PieceCodec(
        ids,
        scores,
        byte_ids,
        processor.unk_id(),
        processor.decode([processor.unk_id()]),
    )

    probe = "  Unbelievably ﬁne\tＷords,  1234 of thém: \U0001f9ee "
    matches_reference = codec.encode(pa.array([probe])).tolist() == [
        processor.encode(probe)
    ]
    if not matches_reference or any(re.search("[^ ] ", piece) for piece in ids):
        raise ValueError(
            "Only BPE models with byte fallback, no normalisation and no pieces across words will do."
        )
    return codec


class PieceCodec:
    """Vectorized BPE encoder and decoder. `ids` maps each regular piece, written with literal spaces, to its id."""

    def __init__(
        self,
        ids: dict[str, int],
        scores: np.ndarray,
        byte_ids: list[int],
        unknown_id: int,
        unknown_text: str,
    ):
        self._size = len(scores)
        self._unknown_id = unknown_id
        self._byte_ids = np.array(byte_ids, np.int32)
        ranks = np.unique(-scores, return_inverse=True)[1]
        self._merges = MergeTable(ids, ranks)
        self._blank_length = _blank_length(ids, ranks, self._merges)

        # An out-of-vocabulary character maps to the symbol `size + code point`, which never merges.
        self._symbols = np.arange(
            self._size, self._size + _NUM_CODE_POINTS, dtype=np.int32
        )
        self._opens_word = np.zeros(self._size, bool)
        id_to_bytes = {i: bytes([byte]) for byte, i in enumerate(byte_ids)} | {
            unknown_id: unknown_text.encode()
        }
        for piece, i in ids.items():
            id_to_bytes[i], self._opens_word[i] = piece.encode(), piece[0] == " "
            if len(piece) == 1:
                self._symbols[ord(piece)] = i
        self._spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(self._size)], pa.large_binary()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts as token ids, running BPE only once per distinct word in the batch."""
        data, offsets = to_byte_buffer(pc.replace_substring(texts, _SPACE_MARKER, " "))
        has_text = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][has_text], ord(" "))
        offsets = offsets + lengths_to_offsets(has_text)

        word_offsets = self._word_cuts(data, offsets)
        words = from_byte_buffer(data, word_offsets).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return build_list_array(
            ids.values, ids.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)]
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().to_numpy()
        list_offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
        ids = np.where((ids >= 0) & (ids < self._size), ids, self._unknown_id)
        data, piece_offsets = to_byte_buffer(self._spellings.take(ids))

        # Strip the space prepended during encoding from the first non-empty piece.
        starts = piece_offsets[list_offsets[:-1]]
        ends = piece_offsets[list_offsets[1:]]
        has_text = starts < ends
        starts[has_text] += self._opens_word[
            ids[np.searchsorted(piece_offsets, starts[has_text], "right") - 1]
        ]
        return pa.array(
            [
                _decode_utf8_lossy(data[start:end].tobytes())
                for start, end in zip(starts, ends)
            ],
            pa.string(),
        )

    def _word_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return boundaries no piece spans: the start of each run of spaces, and after each longest all-space piece in it."""
        is_space = data == ord(" ")
        is_boundary = np.append(is_space, True)
        is_boundary[1:-1] &= ~is_space[:-1]
        is_boundary[offsets] = True
        if self._blank_length:
            boundaries = np.flatnonzero(is_boundary)
            extra_spaces = np.flatnonzero(is_space & ~is_boundary[:-1])
            positions_in_run = (
                extra_spaces - boundaries[np.searchsorted(boundaries, extra_spaces) - 1]
            )
            is_boundary[extra_spaces[positions_in_run % self._blank_length == 0]] = True
        return np.flatnonzero(is_boundary)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        code_points = np.frombuffer(
            to_byte_buffer(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        offsets = lengths_to_offsets(
            pc.utf8_length(words.view(pa.large_string())).to_numpy()
        )
        is_word_start = np.zeros(len(code_points), bool)
        is_word_start[offsets[:-1]] = True
        symbols = self._merges.merge(self._symbols[code_points], is_word_start)

        oov_positions = np.flatnonzero(symbols >= self._size)
        fallback_bytes, fallback_offsets = to_byte_buffer(
            pa.array(map(chr, code_points[oov_positions].tolist()), pa.string())
        )
        id_cnts = (symbols >= 0).astype(np.int8)
        id_cnts[oov_positions] = byte_cnts = np.diff(fallback_offsets)
        ids = np.repeat(symbols, id_cnts)
        id_offsets = lengths_to_offsets(id_cnts)
        ids[
            np.repeat(id_offsets[oov_positions], byte_cnts)
            + segment_positions(byte_cnts)
        ] = self._byte_ids[fallback_bytes]
        return build_list_array(ids, id_offsets[offsets])


def _blank_length(
    ids: dict[str, int], ranks: np.ndarray, merge_table: MergeTable
) -> int:
    """Return the length of the longest all-space piece if every longer run of spaces starts with that piece, else 0."""
    space_pieces = [piece for piece in ids if "  " in piece]
    if not space_pieces or any(
        piece.strip(" ") or ranks[ids[piece]] < ranks.max() for piece in space_pieces
    ):
        return 0
    longest = max(space_pieces)
    longer_runs = (
        np.arange(length) for length in range(len(longest), 2 * len(longest) + 1)
    )
    first_pieces = {
        merge_table.merge(np.full(len(run), ids[" "]), run == 0)[0]
        for run in longer_runs
    }
    return len(longest) if first_pieces == {ids[longest]} else 0


def _decode_utf8_lossy(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub(r"[\udc80-\udcff]", "�", data.decode(errors="surrogateescape"))
