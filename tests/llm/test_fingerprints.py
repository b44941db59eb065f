"""Tests that fingerprints match a reference implementation and that similarity tracks text overlap."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from clickmart.llm import fingerprints as digests
from clickmart.llm.arrays import to_byte_buffer
from tests.compare import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_df,
    make_long_texts,
    make_docs_df,
    prose,
)


def fingerprint(text: str | None) -> str:
    return digests.compute_fingerprints(pa.array([text or ""]))[0]


def near(left: str, right: str) -> float:
    return digests.compute_similarities(
        [fingerprint(left)], [fingerprint(right)]
    ).item()


def test_sliding_window_entropies_match_reference():
    data = (
        prose(1, 40).encode()
        + bytes(100)
        + random.Random(1).randbytes(200)
        + bytes(range(64))
    )
    histograms = (
        Counter(data[start : start + 64]).values() for start in range(len(data) - 63)
    )
    expected = [
        sum(count / 64 * math.log2(64 / count) for count in counts) * 1000 / 6
        for counts in histograms
    ]
    assert digests.window_entropies(
        np.frombuffer(data, np.uint8)
    ).tolist() == pytest.approx(expected, abs=1.1)


def test_selects_windows_meeting_popularity_threshold_as_features(monkeypatch):
    monkeypatch.setattr(digests, "_BLOCK", 100)
    data, offsets = to_byte_buffer(
        pa.array([prose(1, 300), "", "x" * 63, "y" * 64, "ab" * 200, prose(2, 20)])
    )
    expected = []
    for start, end in zip(offsets, offsets[1:]):
        ranks = (
            digests.rank_entropies()[digests.window_entropies(data[start:end])]
            if end - start >= 64
            else []
        )
        neighbourhoods = (
            range(max(first, 0), min(first + 64, len(ranks)))
            for first in range(-63, len(ranks))
        )
        popularity = Counter(
            min(positions, key=ranks.__getitem__)
            for positions in neighbourhoods
            if positions
        )
        expected += [start + pos for pos in sorted(popularity) if popularity[pos] >= 16]
    assert digests.select_feature_offsets(data, offsets).tolist() == expected


@pytest.mark.parametrize("word_cnt", [600, 20_000])
def test_similarity_tracks_text_overlap(word_cnt):
    text = prose(1, word_cnt)
    other = prose(2, word_cnt)
    assert near(text, text) == 1 and near(text, other) < 0.03
    for overlap in (0.25, 0.5, 0.9):
        split_at = int(len(text) * overlap)
        assert near(text, text[:split_at] + other[split_at:]) == pytest.approx(
            overlap, abs=0.12
        )
        assert near(other[split_at:] + text[:split_at], text) == pytest.approx(
            overlap, abs=0.17
        )


def test_similarity_is_independent_of_batching(monkeypatch):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 9000),
        prose(1, 5000) + prose(2, 900),
        prose(2, 900),
        prose(2, 300),
    ]
    expected = list(map(near, texts, texts[1:]))
    monkeypatch.setattr(digests, "_FILTER_PAIRS_AT_ONCE", 3)
    fingerprints = list(map(fingerprint, texts))
    assert (
        digests.compute_similarities(fingerprints[:-1], fingerprints[1:]).tolist()
        == expected
    )
    assert digests.compute_similarities([], []).tolist() == []


def test_fingerprint_is_independent_of_batching(spark):
    texts = [*EDGE_CASE_TEXTS, *make_long_texts(), *map(prose, range(20))]
    result_df = digests.add_fingerprints(
        make_docs_df(spark, texts).withColumn("fingerprint", lit(0)).coalesce(1)
    )
    assert_rows(
        result_df.drop("text"),
        [(doc_id, fingerprint(text)) for doc_id, text in enumerate(texts)],
    )


def test_texts_and_stored_fingerprints_give_same_similarity(spark):
    pairs = [(0, None, ""), (1, "short", "shirt"), (2, prose(1), prose(1) + prose(2))]
    compared_df = digests.compare_texts(
        make_df(spark, pairs, "no int, text string, copy string"), ["copy"]
    )
    stored_df = compared_df.withColumn(
        "fingerprint", when(col("no") != 1, col("fingerprint"))
    )
    result_df = digests.compare_fingerprints(
        stored_df, "fingerprint", "copy_fingerprint"
    ).select("no", "near_copy", "likeness")
    assert_rows(
        result_df, [(0, 1.0, 1.0), (1, 0.0, None), (2, *[near(*pairs[2][1:])] * 2)]
    )


def test_empty_input(spark):
    assert digests.add_fingerprints(make_docs_df(spark, [])).collect() == []
