"""Select documents similar to a target corpus using importance resampling (Xie et al., 2023).

The target and raw corpora are each modelled as a bag of hashed unigrams and bigrams. A document's importance weight
is its likelihood ratio under the two models. Taking the top k by log weight plus Gumbel noise samples without
replacement in proportion to the weights.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    floor,
    lit,
    log,
    shiftright,
)

from clickmart.llm.arrays import (
    GOLDEN_GAMMA,
    to_byte_buffer,
    hash_spans,
    mix64,
    find_runs,
    segment_sums,
    translate,
)
from clickmart.llm.batches import (
    limit_arrow_batch_size,
    split_batch,
    whole_text,
    with_arrow_columns,
)
from clickmart.llm.tables import deterministic_uniform
from clickmart.sources.folders import Scratch

# A token is a run of alphanumerics (1) or of punctuation (2). Whitespace and control bytes (0) are delimiters.
_BYTE_CLASSES = bytes(
    0 if byte <= 32 else 1 if byte > 127 or chr(byte).isalnum() else 2
    for byte in range(256)
)

# Weights are summed in fixed point (units of 1 / _SCALE), so results do not depend on how rows are batched.
_SCALE = 1 << 24
_RADIX_BITS = 16

_NUM_FOLDS = 8


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_target_docs: int = 100_000,
    false_negative_cost: float = 4.0,
    seed: int = 0,
    text: str = "text",
) -> DataFrame:
    """Resample `docs` towards those with `quality` 1 in `labels`, adding the columns from `importance_resample`.

    The target model is fitted on a random sample of at most `max_target_docs` good documents; the raw counts cover
    every document. The sample size minimises the misclassification cost on the labels, where dropping a good document
    costs `false_negative_cost` times as much as keeping a bad one. Each document's highest label is used, and null
    labels and ids are ignored. All documents are kept unless both good and bad labels are present.

    Documents are scored out of fold to avoid leakage. Otherwise labelled documents would outscore the rest, and a
    sample size tuned on them would drop good unlabelled documents.
    """
    valid_labels = labels.select("doc_id", "quality").dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(
        (F.max("quality") == 1).alias("is_good")
    )
    target_ids = (
        doc_labels.where("is_good")
        .orderBy(deterministic_uniform(seed, "doc_id"))
        .limit(max_target_docs)
        .select("doc_id")
    )
    target = docs.select("doc_id", text).join(
        broadcast(target_ids), "doc_id", "left_semi"
    )

    def choose_sample_size(weights: DataFrame) -> int:
        by_bin = weights.join(doc_labels, "doc_id", "left").groupBy(floor("log_weight"))
        histogram = by_bin.agg(
            count("*"), count_if("is_good"), count_if(~col("is_good"))
        ).collect()
        bins, doc_cnts, good_cnts, bad_cnts = (
            np.array(sorted(histogram), np.int64).reshape(-1, 4).T
        )
        if not good_cnts.any():
            return int(doc_cnts.sum())
        return int(
            doc_cnts[
                bins
                > _find_best_threshold(bins, false_negative_cost * good_cnts - bad_cnts)
            ].sum()
        )

    return importance_resample(
        docs,
        target,
        choose_sample_size,
        sharpen_short=True,
        fold_cnt=_NUM_FOLDS,
        seed=seed,
        text=text,
    )


def importance_resample(
    docs: DataFrame,
    target: DataFrame,
    sample_size: int | Callable[[DataFrame], int],
    bucket_cnt: int = 1 << 14,
    features_per_passage: int = 512,
    sharpen_short: bool = False,
    fold_cnt: int = 1,
    seed: int = 0,
    text: str = "text",
) -> DataFrame:
    """Add `n_features`, `log_weight`, `sample_key` and a `keep` flag marking the `sample_size` sampled rows.

    `sample_size` may also be a callable that takes a DataFrame of all `doc_id` and `log_weight` values. Every n-gram
    contributes, but log weights of long texts are normalised to `features_per_passage` features so that length does
    not dominate content. With `sharpen_short`, those of shorter texts are scaled up to the same sampling variance, so
    a single threshold works for both.

    Set `fold_cnt` above 1 if the target is a subset of `docs`. Texts are then assigned to folds by content hash and
    scored by target and raw models fitted on the other folds, which exclude the text and its duplicates.

    Null and empty texts have no features and a log weight of 0. If the target is empty, all log weights are 0. The
    noise is determined by `seed`, `doc_id` (which may be null) and the weight, so duplicate rows tie. Rows that tie
    with the last sampled row are also kept.
    """
    log_ratios = _log_ratios(
        *(
            _bucket_counts(corpus, text, bucket_cnt, fold_cnt)
            for corpus in (target, docs)
        )
    ).ravel()

    def compute_log_weights(texts: pa.Array) -> tuple:
        unigrams, bigrams, offsets = _hashed_ngrams(texts, bucket_cnt, fold_cnt)
        feature_cnts = 2 * np.diff(offsets)
        sums = segment_sums(log_ratios[unigrams] + log_ratios[bigrams], offsets)
        length_ratios = feature_cnts.clip(1) / features_per_passage
        return feature_cnts, sums / _SCALE / np.maximum(
            length_ratios, np.sqrt(length_ratios) if sharpen_short else 1
        )

    weighted_docs = with_arrow_columns(
        docs,
        [whole_text(text)],
        compute_log_weights,
        "n_features bigint, log_weight double",
    )
    sample_key = col("log_weight") - log(
        -log(deterministic_uniform(seed, "doc_id", "log_weight"))
    )
    priority = floor(sample_key * _SCALE)

    # Stage only the weights. Recomputing them afterwards is cheaper than shuffling the texts for a join.
    with Scratch(docs.sparkSession) as scratch:
        weights = scratch.stage(weighted_docs.select("doc_id", "log_weight"))
        k = min(
            sample_size(weights) if callable(sample_size) else sample_size,
            weights.count(),
        )
        keep = (
            priority >= _kth_largest(weights.select(priority.alias("value")), k)
            if k > 0
            else lit(False)
        )
    return weighted_docs.withColumns({"sample_key": sample_key, "keep": keep})


def _find_best_threshold(bins: np.ndarray, drop_costs: np.ndarray) -> float:
    """Return the midpoint of the threshold range that minimises the total cost of dropping all lower `bins`."""
    cumulative_costs = np.cumsum([0, *drop_costs])
    edges = [-np.inf, *bins, np.inf]
    first, last = np.flatnonzero(cumulative_costs == cumulative_costs.min())[[0, -1]]
    return (edges[first] + edges[last + 1]) / 2 if first else -np.inf


def _hashed_ngrams(
    texts: pa.Array, bucket_cnt: int, fold_cnt: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash buckets of the unigram and bigram ending at each token, and each text's token offset.

    Each fold has its own range of `bucket_cnt` buckets, directly after the previous fold's range.
    """
    data, offsets = to_byte_buffer(texts)
    starts, ends, offsets = find_runs(translate(data, _BYTE_CLASSES), offsets)
    tokens = hash_spans(data, starts, ends)
    prev_tokens = np.insert(tokens, 0, 0)
    prev_tokens[offsets] = 0
    prev_tokens = prev_tokens[:-1]
    # All bigrams of a repeated token share one bucket, so repetition is detected even for words with sparse counts.
    bigrams = np.where(
        prev_tokens == tokens, 0, mix64(prev_tokens * GOLDEN_GAMMA + tokens)
    )
    unigrams, bigrams = (
        ((hashes >> 32) * bucket_cnt >> 32).view(np.int64)
        for hashes in (tokens, bigrams)
    )
    fold_offsets = np.repeat(
        segment_sums(unigrams, offsets) % fold_cnt * bucket_cnt, np.diff(offsets)
    )
    return fold_offsets + unigrams, fold_offsets + bigrams, offsets


def _bucket_counts(
    docs: DataFrame, text: str, bucket_cnt: int, fold_cnt: int
) -> np.ndarray:
    """Return out-of-fold n-gram counts with shape (fold, bucket), or the full counts if there is only one fold."""
    total_buckets = fold_cnt * bucket_cnt

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(total_buckets, np.int64)
        for batch in batches:
            for (texts,) in split_batch(batch.columns):
                unigrams, bigrams, _ = _hashed_ngrams(texts, bucket_cnt, fold_cnt)
                counts += np.bincount(unigrams, minlength=total_buckets) + np.bincount(
                    bigrams, minlength=total_buckets
                )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "ngram_cnt": counts[counts > 0]}
        )

    limit_arrow_batch_size(docs.sparkSession)
    partial_counts = docs.select(whole_text(text).alias("text")).mapInArrow(
        count_ngrams, "bucket bigint, ngram_cnt bigint"
    )
    buckets, totals = (
        partial_counts.groupBy("bucket").sum("ngram_cnt").toArrow().columns
    )
    in_fold_counts = np.bincount(
        buckets.to_numpy(), totals.to_numpy(), total_buckets
    ).reshape(fold_cnt, bucket_cnt)
    return (
        in_fold_counts.sum(axis=0) - in_fold_counts if fold_cnt > 1 else in_fold_counts
    )


def _log_ratios(target_counts: np.ndarray, raw_counts: np.ndarray) -> np.ndarray:
    """Return the target-to-raw log probability ratios in fixed point.

    The target model is smoothed towards the raw model so that a small target does not over-penalise unseen n-grams.
    """
    bucket_cnt = raw_counts.shape[1]
    raw_probs = (raw_counts + 1) / (raw_counts.sum(axis=1, keepdims=True) + bucket_cnt)
    target_probs = (target_counts + bucket_cnt * raw_probs) / (
        target_counts.sum(axis=1, keepdims=True) + bucket_cnt
    )
    return np.rint(np.log(target_probs / raw_probs) * _SCALE).astype(np.int64)


def _kth_largest(df: DataFrame, k: int) -> int:
    """Find the k-th largest bigint `value` by radix selection, 16 bits per pass, to avoid a global sort."""
    for shift in range(64 - _RADIX_BITS, -1, -_RADIX_BITS):
        leading_bits = shiftright("value", shift)
        for prefix, row_cnt in sorted(
            df.groupBy(leading_bits).count().collect(), reverse=True
        ):
            if k <= row_cnt:
                break
            k -= row_cnt
        df = df.where(leading_bits == prefix)
    return prefix
