"""Count byte-level BPE tokens without materializing them."""

import json
import os
import re
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from clickmart.llm.arrays import from_byte_buffer, to_byte_buffer, segment_sums
from clickmart.llm.batches import (
    LARGE_SLICE_BYTES,
    cache_per_worker,
    whole_text,
    with_arrow_columns,
)
from clickmart.llm.chunks import find_chunk_boundaries, is_plain_byte_level
from clickmart.llm.tables import resolve_vocabulary_path

# Each worker caches token counts for this many short chunks, using about 100 MB.
_MAX_CACHED_CHUNKS = 1_000_000
_MAX_CACHED_CHUNK_BYTES = 32

_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def count_tokens(
    docs: DataFrame, vocabulary: str | os.PathLike | None = None, text: str = "text"
) -> DataFrame:
    """Add `n_bytes` and `n_tokens` for each full text, using a byte-level BPE vocabulary in `tokenizers` format.

    BOS and EOS tokens are not added, and a special token that appears in the text counts as one token. Null and empty
    texts have 0 tokens. Rows are processed independently, so duplicate rows get the same counts.
    """
    counter = MergeCounter(
        json.loads(
            resolve_vocabulary_path(vocabulary, "byte_bpe_50k.json").read_bytes()
        )
    )
    get_cache = cache_per_worker(docs.sparkSession, dict)

    def count_batch(texts: pa.Array) -> tuple:
        data, offsets = to_byte_buffer(texts)
        boundaries = find_chunk_boundaries(data, offsets)
        chunks = from_byte_buffer(data, boundaries).dictionary_encode()
        counts = counter.count_chunks(
            chunks.dictionary.to_numpy(zero_copy_only=False), get_cache()
        )
        return np.diff(offsets), segment_sums(
            counts[chunks.indices.to_numpy()], np.searchsorted(boundaries, offsets)
        )

    return with_arrow_columns(
        docs,
        [whole_text(text)],
        count_batch,
        "n_bytes bigint, n_tokens bigint",
        LARGE_SLICE_BYTES,
    )


class MergeCounter:
    """Counts tokens by applying a vocabulary's BPE merge rules."""

    def __init__(self, spec: dict):
        if not is_plain_byte_level(spec):
            raise ValueError(
                "Only byte-level BPE without normalisation, affixes or word-like special tokens will do."
            )
        vocab = spec["model"]["vocab"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        self._byte_symbols = [vocab[char] for char in _byte_alphabet()]
        self._merged = [vocab[left + right] for left, right in merges]

        # Indexed as ranks[left][right]. The last entry is for the sentinel -1, which marks padding and removed symbols.
        self._ranks = [{} for _ in range(max(vocab.values()) + 2)]
        for rank, (left, right) in enumerate(merges):
            self._ranks[vocab[left]][vocab[right]] = rank

        special_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
        )
        self._specials = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        # Delegate pre-tokenization to `tokenizers`, whose Unicode tables define which characters are letters.
        self._splitter = ByteLevel(add_prefix_space=False)

    def count_chunks(self, chunks: np.ndarray, cache: dict[bytes, int]) -> np.ndarray:
        """Return the token count of each UTF-8 chunk."""

        def cache_count(chunk: bytes, token_cnt: int) -> int:
            if len(chunk) <= _MAX_CACHED_CHUNK_BYTES:
                cache[chunk] = token_cnt
            return token_cnt

        def count_chunk(chunk: bytes) -> int:
            parts = self._specials.split(chunk.decode())
            token_cnt = len(parts) - 1
            for part in parts:
                for _, (start, end) in self._splitter.pre_tokenize_str(part):
                    word = part[start:end].encode()
                    token_cnt += cache.get(word) or cache_count(
                        word, len(word) - self.merge_cnt(word)
                    )
            return cache_count(chunk, token_cnt)

        while (
            len(cache) > _MAX_CACHED_CHUNKS
        ):  # Evict the newest entries first, since frequent words are cached early.
            cache.popitem()
        return np.array(
            [cache.get(chunk) or count_chunk(chunk) for chunk in chunks], np.int64
        )

    def merge_cnt(self, word: bytes) -> int:
        """Count the BPE merges applied to a word in O(n log n) time.

        Symbols are stored in a doubly linked list, and a min-heap orders adjacent pairs by rank, then position.
        Entries invalidated by an earlier merge are skipped when popped.
        """
        ranks, merged_ids = self._ranks, self._merged
        symbols = [*map(self._byte_symbols.__getitem__, word), -1]
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 2))
        heap = [
            rank << _POSITION_BITS | pos
            for pos in range(len(word) - 1)
            if (rank := ranks[symbols[pos]].get(symbols[pos + 1])) is not None
        ]
        heapify(heap)

        merge_cnt = 0
        while heap:
            entry = heappop(heap)
            rank, pos = entry >> _POSITION_BITS, entry & _POSITION_MASK
            second_pos = next_pos[pos]
            if ranks[symbols[pos]].get(symbols[second_pos]) != rank:
                continue
            merge_cnt += 1
            symbols[pos] = symbol = merged_ids[rank]
            symbols[second_pos] = -1
            left, right = prev_pos[pos], next_pos[second_pos]
            next_pos[pos], prev_pos[right] = right, pos
            if (rank := ranks[symbols[left]].get(symbol)) is not None:
                heappush(heap, rank << _POSITION_BITS | left)
            if (rank := ranks[symbol].get(symbols[right])) is not None:
                heappush(heap, rank << _POSITION_BITS | pos)
        return merge_cnt


def _byte_alphabet() -> list[str]:
    """Return the BPE byte-to-character table: visible Latin-1 bytes map to themselves, the rest to U+0100 onwards."""
    substitutes = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]
