"""Tests that the prefix-filtered similarity join matches a brute-force comparison of all pairs."""

import random
import re
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from clickmart.llm import jaccard, queries
from clickmart.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from tests.compare import assert_matches_sql, assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_df,
    make_docs_df,
    prose,
    random_words,
)

FOUR_GRAM_SIMILARITY = SimilarityConfig(shingle_words=4, threshold=0.85)


def shingles(text: str | None, width: int) -> frozenset:
    tokens = re.findall(rb"\S+", (text or "").encode().lower())
    return frozenset(
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    )


def brute_force_similar_pairs(
    sets: list[frozenset], threshold: Fraction
) -> list[tuple]:
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(len(sets)), 2)
    )
    candidates = (
        (a, b, overlap, len(sets[a]) + len(sets[b]) - overlap)
        for a, b, overlap in overlaps
        if overlap
    )
    return [pair for pair in candidates if pair[2] >= threshold * pair[3]]


def expected_clusters(texts: list[str | None], config: SimilarityConfig) -> list[tuple]:
    sets = [shingles(text, config.shingle_words) for text in texts]
    labels = list(range(len(texts)))
    for a, b, *_ in brute_force_similar_pairs(sets, config.fraction):
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    filled_texts = [text or "" for text in texts]
    return [
        (i, len(sets[i]), label, filled_texts.index(filled_texts[i]))
        for i, label in enumerate(labels)
    ]


def add_typos(tokens: list[str], num_edits: int, rng: random.Random) -> list[str]:
    positions = set(rng.sample(range(len(tokens)), num_edits))
    return [
        f"typo{rng.randrange(3)}" if i in positions else token
        for i, token in enumerate(tokens)
    ]


def make_near_duplicate_texts() -> list[str | None]:
    """Build near-duplicate groups above and below the threshold, a long chain, a shared passage and boundary cases."""
    rng = random.Random(5)
    vocab = [f"w{i}" for i in range(400)]
    near_duplicates = [
        add_typos(random_words(seed, 100), rng.randrange(4), rng)
        for seed in (1, 1, 1, 2, 3) * 40
    ]
    chain = [vocab[start : start + 100] for start in range(100, 300, 7)]
    shared_prefix_docs = [
        random_words(4, 90) + random_words(100 + i, i) for i in range(30)
    ]
    boundary_cases = [vocab[:23], vocab[:20], vocab[50:73], vocab[50:69]]
    long_docs = [random_words(6, 30_000), add_typos(random_words(6, 30_000), 100, rng)]
    texts = [
        " ".join(tokens)
        for tokens in near_duplicates
        + chain
        + shared_prefix_docs
        + boundary_cases
        + long_docs
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "Two\tWORDS",
        "two words ",
        "Été",
        "été",
        "a a a a a a",
        "a a a a",
        "a a a",
    ]
    rng.shuffle(texts)
    return texts


def test_clusters_match_brute_force(spark):
    texts = make_near_duplicate_texts()
    docs_df = make_docs_df(spark, texts).withColumns(
        {"size": lit("clash"), "digest": lit(0)}
    )
    assert_rows(
        cluster_near_duplicates(docs_df, FOUR_GRAM_SIMILARITY),
        expected_clusters(texts, FOUR_GRAM_SIMILARITY),
    )


def test_later_rounds_find_pairs_missed_by_initial_pivots(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_PIVOT_GROWTH", 12)
    rng = random.Random(1)
    config = SimilarityConfig(shingle_words=1, threshold=0.7)
    texts = [" ".join(rng.sample("abcdefghijklmnop", 7)) for _ in range(200)]
    assert_rows(
        cluster_near_duplicates(make_docs_df(spark, texts), config),
        expected_clusters(texts, config),
    )


def test_similar_pairs_match_brute_force(spark):
    texts = list(dict.fromkeys(text or "" for text in make_near_duplicate_texts()))
    expected = brute_force_similar_pairs(
        [shingles(text, 4) for text in texts], FOUR_GRAM_SIMILARITY.fraction
    )
    assert_rows(
        find_similar_pairs(
            make_docs_df(spark, texts + texts[:50]), FOUR_GRAM_SIMILARITY
        ),
        expected,
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    first, second, third = map(prose, range(3))
    expected = [
        (1, first),
        (2, second),
        (2, prose(9)),
        (None, third),
        (7, None),
        (8, " "),
        (8, " "),
    ]
    duplicates = [
        (1, first),
        (5, first),
        (None, first),
        (4, f"{first} tail"),
        (3, second.upper()),
        (None, third),
    ]
    deduplicated_df = drop_near_duplicates(
        make_df(spark, duplicates + expected).withColumn("first_id", lit("clash"))
    )
    assert_rows(deduplicated_df, [(*row, "clash") for row in expected])


def test_empty_input(spark):
    assert cluster_near_duplicates(make_docs_df(spark, [])).collect() == []


def test_jaccard_components_query_matches_sql(spark, small_dir):
    assert_matches_sql(
        queries.jaccard_components(spark, small_dir), "jaccard_components", small_dir
    )


def test_rejects_zero_threshold():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0)
