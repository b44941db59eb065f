"""Tests for PII pattern matching and the tagger that extends it. All addresses and numbers are synthetic."""

import random
import re
from hashlib import sha256
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from clickmart.llm import pii, queries
from clickmart.llm.pii_examples import generate_synthetic_examples
from clickmart.llm.pii_patterns import PII_KINDS, pattern_spans
from clickmart.llm.tagger import Tagger
from clickmart.llm.viterbi import SCALE, viterbi_decode
from tests.compare import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_df,
    make_docs_df,
    prose,
    read_parquet_rows,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def plain_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, match: str) -> bool:
        digits = re.findall("[0-9]", match)[::-1]
        luhn_digits = "".join(
            str(int(digit) * (1 + pos % 2)) for pos, digit in enumerate(digits)
        )
        if kind == "ip":
            return max(map(int, match.split("."))) <= 255
        if kind == "card":
            return 13 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return pii.fit_corpus_tagger(
        make_docs_df(spark, [*map(prose, range(300)), *EDGE_CASE_TEXTS])
    )


@pytest.fixture
def tiny():
    rng = np.random.default_rng(1)
    shapes = [
        weights.shape for weights in Tagger.untrained(np.array([0, 1, 1, 2]), 3, 2, rng)
    ]
    return Tagger(*(rng.normal(size=shape) for shape in shapes)), rng.integers(
        4, size=(5, 40)
    )


def path_scores(tagger: Tagger, scores: np.ndarray) -> dict[tuple, float]:
    paths = product(range(3), repeat=len(scores))
    transitions = tagger.transitions
    return {
        path: scores[range(len(path)), path].sum()
        + transitions[path[:-1], path[1:]].sum()
        for path in paths
    }


def test_pattern_spans_match_reference():
    rng = random.Random(1)
    parts = [
        *"ab@@..._+- (é٣",
        "1",
        "0",
        "25",
        "255",
        "256",
        "007",
        "1.2.3",
        "4111 1111",
        "+1 555",
        "x@y.z",
        "0000",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(20_000)]
    expected = list(map(plain_spans, texts))
    assert list(map(pattern_spans, texts)) == expected
    assert {kind for spans in expected for kind, *_ in spans} == set(PII_KINDS)


def test_patterns_avoid_excessive_backtracking():
    assert pattern_spans(
        "a" * 10**6 + "@ " + "7" * 10**6 + ".1.1.1 " + "@a.b" * 2
    ) == [("email", 2_000_010, 2_000_017)]


def test_viterbi_matches_brute_force(tiny):
    tagger, symbols = tiny
    scores = tagger.scores(symbols) + np.linspace(-3, 9, 40) * np.array([[1], [0], [0]])
    for seq_idx, path in enumerate(
        viterbi_decode([scores], tagger.transitions, np.zeros(40, bool)).reshape(40, -1)
    ):
        score_by_path = path_scores(tagger, scores[..., seq_idx])
        assert tuple(path) == max(
            score_by_path,
            key=lambda tags: tagger.transitions[0, tags[0]] + score_by_path[tags],
        )


@pytest.mark.parametrize("stickiness", [0, 4, 40])
def test_windowed_viterbi_finds_globally_optimal_path(stickiness):
    """Higher self-transition scores make a tag depend on more distant windows."""
    rng = np.random.default_rng(stickiness)
    window_counts = [1, 70, 2, 1, 26]
    window_size = 30
    transitions = np.rint(
        rng.normal(size=(4, 4)) * SCALE
    ) / SCALE + stickiness * np.eye(4)
    scores = np.rint(rng.normal(size=(100 * window_size, 4)) * SCALE) / SCALE
    batches = np.array_split(
        scores.reshape(100, window_size, 4).transpose(1, 2, 0), 7, axis=2
    )
    path = viterbi_decode(
        batches,
        transitions,
        np.concatenate([np.arange(count) > 0 for count in window_counts]),
    )

    boundaries = np.cumsum(window_counts[:-1]) * window_size
    for tags, text_scores in zip(
        np.split(path, boundaries), np.split(scores, boundaries)
    ):
        best = transitions[0] + text_scores[0]
        for step_scores in text_scores[1:]:
            best = (best[:, None] + transitions).max(axis=0) + step_scores
        assert (
            text_scores[range(len(tags)), tags].sum()
            + transitions[[0, *tags[:-1]], tags].sum()
            == best.max()
        )


def test_loss_matches_brute_force_and_gradients_match_finite_differences(tiny):
    tagger, symbols = tiny
    tags = np.random.default_rng(2).integers(3, size=symbols.shape)
    loss, gradients, _ = tagger.loss_and_gradients(symbols, tags)
    seq_scores = [
        path_scores(tagger, scores)
        for scores in tagger.scores(symbols).transpose(2, 0, 1)
    ]
    seq_losses = [
        np.logaddexp.reduce(list(seq.values())) - seq[tuple(path)]
        for seq, path in zip(seq_scores, tags.T)
    ]
    assert loss == pytest.approx(np.mean(seq_losses), rel=1e-5)

    for weights, gradient in zip(tagger, gradients):
        for idx in np.ndindex(weights.shape):
            weights[idx] += 1e-6
            numerical_gradient = (
                tagger.loss_and_gradients(symbols, tags)[0] - loss
            ) / 1e-6
            weights[idx] -= 1e-6
            assert gradient[idx] == pytest.approx(numerical_gradient, abs=1e-3)


def test_predicts_held_out_spans(tagger):
    texts, spans = zip(
        *generate_synthetic_examples(
            [prose(seed, 12) for seed in range(1000, 1200)], 1000, seed=99
        )
    )
    assert (
        np.mean(
            [
                pred == expected
                for pred, expected in zip(pii.predict_spans(tagger, list(texts)), spans)
            ]
        )
        > 0.97
    )


def test_spans_are_not_split_at_window_boundaries(tagger):
    email = "kim.lee [at] example.org"
    filler = prose(7, 200)
    starts = range(pii.WINDOW - 2 * pii.OVERLAP, 2 * pii.WINDOW)
    predicted = pii.predict_spans(
        tagger, [f"{filler[: start - 1]} {email} {filler}" for start in starts]
    )
    assert predicted == [[("email", start, start + len(email))] for start in starts]


def test_redaction(spark, tagger):
    long_text = prose(5, 60_000)
    cases = [
        (text, None)
        for text in [
            *EDGE_CASE_TEXTS,
            long_text,
            "Version 2.0 of 2024-05-01 costs $12.50, see page 1234.",
        ]
    ]
    cases += [
        (
            "\U0001f9eeé ann@example.org, 10.0.0.1 or +1 555 010 0199",
            "\U0001f9eeé <EMAIL>, <IP> or <PHONE>",
        ),
        (
            "Call (555) 010-0199 about 4111 1111 1111 1112 today",
            "Call <PHONE> about <CARD> today",
        ),
        (f"{long_text} root@10.0.0.1", f"{long_text} <EMAIL>"),
    ] * 2
    docs_df = make_df(spark, [(None, text) for text, _ in cases]).withColumn(
        "redacted", lit(0)
    )
    assert_rows(pii.redact_pii(docs_df, tagger).drop("doc_id"), cases)
    assert pii.detect_pii(make_docs_df(spark, []), tagger).collect() == []


@pytest.mark.parametrize(
    ("listed", "marks"),
    [
        ("4111111111111111 5500005555555559", "<CARD> <CARD>"),
        ("+1 (555) 010-0199 192.168.10.254", "<PHONE> <IP>"),
        ("+1-555-010-0199 4111111111111111", "<PHONE> <CARD>"),
        ("josé.garcia@example.org", "<EMAIL>"),
    ],
)
def test_fully_redacts_when_patterns_overmatch_or_undermatch(
    spark, tagger, listed, marks
):
    docs_df = make_docs_df(spark, [f"{prose(1)} {listed} {prose(2)}"])
    assert (
        pii.redact_pii(docs_df, tagger).first().redacted
        == f"{prose(1)} {marks} {prose(2)}"
    )


def test_personal_data_query_matches_reference(spark, small_dir):
    rows_by_id = {
        row.doc_id: row for row in queries.personal_data(spark, small_dir).collect()
    }
    for doc in read_parquet_rows(small_dir, "documents"):
        row, spans = rows_by_id.pop(doc["doc_id"]), plain_spans(doc["text"])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(kind == span_kind for span_kind, *_ in spans) for kind in PII_KINDS
        )
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert not row.spans or re.search("[0-9@]", doc["text"])
    assert not rows_by_id
