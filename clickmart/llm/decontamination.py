"""Detect benchmark contamination in documents by matching word n-grams with an Aho-Corasick automaton."""

import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    lit,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from clickmart.llm.batches import (
    cache_per_worker,
    unused_name,
    whole_text,
    with_arrow_columns,
)
from clickmart.session import materialize

# Words are runs of digits, ASCII letters (lowercased) and non-ASCII characters. Everything else becomes a space.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
_WORD_PATTERN = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")

_SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    item_texts: tuple[str, ...] = ("text",),
    bytes_per_pass: int = 2 << 20,
    text: str = "text",
) -> DataFrame:
    """Add `n_words`, `n_hit`, `item_ids`, `hit_spans` and `contaminated` to each document.

    N-grams of `window_words` words are extracted from each `item_texts` column of `benchmark` (e.g. a question and
    its answer); shorter texts are used whole. A document word is a hit if it is part of any matching n-gram,
    ignoring ASCII case and punctuation. `item_ids` holds the sorted string IDs of the matched items, and
    `hit_spans` the runs of hit words in the original text, as half-open code point ranges.

    Null and empty texts have no words, in both documents and items. An item with a null `item_id` matches but is
    not listed, duplicate items count once, and an empty benchmark matches nothing.

    Each pass scans every text once, with no shuffle. Every worker builds the automaton, which uses about 400 bytes per
    benchmark byte. A benchmark over `bytes_per_pass` is split into passes of about that size, with the same result.
    """
    texts = explode(array(*map(whole_text, item_texts))).alias("text")
    items = (
        benchmark.select(col("item_id").cast("string"), texts)
        .where("text != ''")
        .distinct()
    )
    byte_cnt = items.agg(
        zeroifnull(F.sum(octet_length(concat_ws("", "item_id", "text"))))
    ).first()[0]
    pass_cnt = byte_cnt // bytes_per_pass + 1

    word_spans_col = unused_name("hit_words")
    result_df = docs.withColumns(
        {
            "item_ids": array().cast("array<string>"),
            word_spans_col: array().cast(_SPANS_SCHEMA),
        }
    )
    for pass_index in range(pass_cnt):
        pass_items = items.where(
            pmod(xxhash64("item_id", "text"), lit(pass_cnt)) == pass_index
        ).collect()
        result_df = _with_hits(
            materialize(result_df) if pass_index else result_df,
            pass_items,
            window_words,
            text,
            word_spans_col,
        )
    return result_df.drop(word_spans_col).withColumn("contaminated", col("n_hit") > 0)


def _with_hits(
    docs: DataFrame,
    items: list[tuple],
    window_words: int,
    text: str,
    word_spans_col: str,
) -> DataFrame:
    """Merge the matches for `items` into the existing `item_ids` and the word index spans in `word_spans_col`."""
    get_automaton = cache_per_worker(
        docs.sparkSession, lambda: _build_automaton(items, window_words)
    )

    def scan_text(
        data: bytes, item_ids: list[str], previous_spans: list[dict]
    ) -> tuple:
        words = data.translate(_NORMALIZATION_TABLE).split()
        item_id_sets = {frozenset(item_ids)}
        is_hit = bytearray(len(words))
        for start, end in map(dict.values, previous_spans):
            is_hit[start:end] = b"\1" * (end - start)
        for start, end, matched_ids in _find_matches(get_automaton(), words):
            is_hit[start:end] = b"\1" * (end - start)
            item_id_sets.add(matched_ids)
        word_spans = [run.span() for run in re.finditer(b"\1+", is_hit)]
        return (
            len(words),
            is_hit.count(1),
            sorted(set().union(*item_id_sets)),
            _to_char_spans(data, word_spans),
            word_spans,
        )

    def scan_batch(
        texts: pa.Array, item_ids: pa.Array, previous_spans: pa.Array
    ) -> zip:
        return zip(
            *map(
                scan_text,
                texts.cast(pa.large_binary()).tolist(),
                item_ids.tolist(),
                previous_spans.tolist(),
            )
        )

    schema = f"n_words bigint, n_hit bigint, item_ids array<string>, hit_spans {_SPANS_SCHEMA}, {word_spans_col} {_SPANS_SCHEMA}"
    return with_arrow_columns(
        docs,
        [whole_text(text), col("item_ids"), col(word_spans_col)],
        scan_batch,
        schema,
    )


def _build_automaton(
    items: list[tuple[str | None, str]], window_words: int
) -> ahocorasick.Automaton:
    """Build an automaton that maps each n-gram to its word count and the IDs of the items containing it."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = text.encode().translate(_NORMALIZATION_TABLE).split()
        for start in range(max(len(words) - window_words + 1, bool(words))):
            item_ids_by_ngram[
                _join_padded_words(words[start : start + window_words])
            ].add(item_id)

    automaton = ahocorasick.Automaton()
    for ngram, item_ids in item_ids_by_ngram.items():
        automaton.add_word(ngram, (ngram.count(" ") - 1, frozenset(item_ids - {None})))
    automaton.make_automaton()
    return automaton


def _join_padded_words(words: list[bytes]) -> str:
    """Join and pad words with spaces so that only whole words match, decoding each byte as one character."""
    return f" {b' '.join(words).decode('latin-1')} "


def _find_matches(
    automaton: ahocorasick.Automaton, words: list[bytes]
) -> Iterator[tuple[int, int, frozenset]]:
    """Yield the start word index, exclusive end word index and item IDs of each matching n-gram."""
    padded_text = _join_padded_words(words)
    end_word = previous_end = 0
    for match_end, (word_cnt, item_ids) in (
        automaton.iter(padded_text) if len(automaton) else ()
    ):
        end_word += padded_text.count(" ", previous_end, match_end)
        previous_end = match_end
        yield end_word - word_cnt, end_word, item_ids


def _to_char_spans(
    data: bytes, word_spans: list[tuple[int, int]]
) -> list[tuple[int, int]]:
    """Convert word index spans to code point spans."""
    if not word_spans:
        return []
    word_bounds = np.fromiter(
        (word.span() for word in _WORD_PATTERN.finditer(data.decode())),
        (np.int64, 2),
        word_spans[-1][1],
    )
    return [
        (word_bounds[start, 0], word_bounds[end - 1, 1]) for start, end in word_spans
    ]
