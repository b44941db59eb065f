"""Tests that importance resampling favours documents similar to the target corpus and samples by weight."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col, expr, lit, median

from clickmart.llm.quality import classify_quality, importance_resample
from clickmart.llm.tables import read_table
from tests.llm.corpora import EDGE_CASE_TEXTS, make_df, make_docs_df, prose

LABELS_SCHEMA = "doc_id bigint, quality int"


def ngrams(text: str | None) -> list:
    tokens = re.findall(r"[a-z]+|[^a-z ]+", text or "")
    return tokens + [
        () if prev == token else (prev, token)
        for prev, token in zip([None, *tokens], tokens)
    ]


def test_weights_are_likelihood_ratios_and_top_sample_keys_are_kept(spark):
    texts = [
        "a cat sat.",
        "a dog sat!!",
        "buy buy buy now!!",
        None,
        "",
        "a cat and a dog. " * 20_000,
    ]
    num_buckets = 1 << 16
    raw = Counter(ngram for text in texts for ngram in ngrams(text))
    target = Counter(ngrams(texts[0]) * 500)

    def expected_log_weight(text: str | None) -> float:
        total = 0.0
        for ngram, count in Counter(ngrams(text)).items():
            p_raw = (raw[ngram] + 1) / (raw.total() + num_buckets)
            total += count * math.log(
                (target[ngram] + num_buckets * p_raw)
                / (target.total() + num_buckets)
                / p_raw
            )
        return total / max(len(ngrams(text)) / 512, 1)

    docs_df = make_docs_df(spark, texts).withColumn("keep", lit("clash"))
    rows = sorted(
        importance_resample(
            docs_df, make_docs_df(spark, texts[:1] * 500), 2, num_buckets
        ).collect()
    )
    assert [row.n_features for row in rows] == [len(ngrams(text)) for text in texts]
    assert [row.log_weight for row in rows] == pytest.approx(
        list(map(expected_log_weight, texts)), abs=1e-4
    )
    assert [row.keep for row in sorted(rows, key=lambda row: -row.sample_key)] == [
        True
    ] * 2 + [False] * 4


def test_samples_rows_in_proportion_to_weight(spark):
    docs_df = make_docs_df(spark, ["yes", "no"] * 10_000)
    target_df = make_docs_df(spark, ["yes", "yes", "no"] * 3000)
    sample = (
        importance_resample(docs_df, target_df, 1000, bucket_cnt=256)
        .where("keep")
        .collect()
    )
    assert len(sample) == 1000
    assert (
        750 < sum(row.text == "yes" for row in sample) < 850
    )  # Two features, each twice as likely, give 4:1 odds.


def test_predicts_held_out_labels(spark, large_dir):
    labels_df = read_table(spark, large_dir, "labels")
    scored_df = classify_quality(
        read_table(spark, large_dir, "documents"), labels_df.where("doc_id % 2 = 0")
    )
    held_out_df = scored_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id")
    keep_rates = dict(
        held_out_df.groupBy("quality").agg(avg(col("keep").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.05


def test_keeps_unlabelled_high_quality_documents_in_small_corpus(spark, large_dir):
    labels_df = read_table(spark, large_dir, "labels")
    docs_df = read_table(spark, large_dir, "documents").where("doc_id % 10 < 3")
    scored_df = classify_quality(docs_df, labels_df.where("doc_id % 20 < 10")).join(
        labels_df, "doc_id"
    )
    stats_df = scored_df.groupBy("quality", expr("doc_id % 20 < 10")).agg(
        expr("avg(int(keep))"), median("log_weight")
    )
    unlabelled_bad, _, unlabelled_good, labelled_good = (
        row[2:] for row in sorted(stats_df.collect())
    )
    assert unlabelled_good[0] > 0.99 and unlabelled_bad[0] < 0.05
    assert unlabelled_good[1] == pytest.approx(labelled_good[1], abs=2)


def test_duplicating_a_document_does_not_change_its_weight(spark):
    def compute_log_weight(num_copies: int) -> float:
        docs_df = make_docs_df(
            spark, [prose(0)] * num_copies + [prose(seed) for seed in range(1, 100)]
        )
        weighted_df = importance_resample(
            docs_df, docs_df.where("length(text) % 2 = 0 OR doc_id = 0"), 0, fold_cnt=4
        )
        return weighted_df.where("doc_id = 0").first().log_weight

    assert compute_log_weight(1) == compute_log_weight(500) != 0


def test_keeps_all_edge_case_rows_without_usable_labels(spark):
    docs_df = make_df(
        spark,
        [*enumerate(EDGE_CASE_TEXTS), (None, prose(1)), (50, prose(2)), (50, prose(2))],
    )
    labels_df = make_df(
        spark, [(None, 0), (1, None), (50, 0), (50, 1), (99, 0)], LABELS_SCHEMA
    )
    assert [row.keep for row in classify_quality(docs_df, labels_df).collect()] == [
        True
    ] * (len(EDGE_CASE_TEXTS) + 3)


def test_empty_inputs(spark):
    assert (
        classify_quality(
            make_docs_df(spark, []), make_df(spark, [], LABELS_SCHEMA)
        ).collect()
        == []
    )
