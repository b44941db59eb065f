"""Queries that run the text operators over the full tables in a data directory.

The tables are `documents` (doc_id, text, source, ...), `labels` (doc_id, quality), `benchmark` (item_id, text) and
`pages` (page_id, url, html). Large outputs are returned as SHA-256 digests, which can be compared across runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from clickmart.llm.batches import whole_text
from clickmart.llm.decontamination import find_contamination
from clickmart.llm.jaccard import SimilarityConfig, cluster_near_duplicates
from clickmart.llm.pieces import encode_pieces
from clickmart.llm.pii import detect_pii, fit_corpus_tagger
from clickmart.llm.pii_patterns import PII_KINDS
from clickmart.llm.quality import classify_quality
from clickmart.llm.sharding import assign_shards
from clickmart.llm.tables import read_table
from clickmart.llm.token_counts import count_tokens
from clickmart.llm.warc import extract_pages, read_archives, write_archives
from clickmart.sources.folders import Scratch


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and whether resampling towards high-quality text selects it."""
    classified = classify_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    return classified.select("doc_id", "n_features", "log_weight", "sample_key", "keep")


def token_counts(
    spark: SparkSession, data_dir: str, context_length: int = 1024
) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds `context_length`."""
    counts = count_tokens(read_table(spark, data_dir, "documents"))
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > context_length).alias("over_limit"),
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity of at least 0.85 on four-word shingles."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=4, threshold=0.85),
    )


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of 16 shards with equal row counts, stratified by source.

    `size` includes one end-of-document byte. `grown_shard`, the assignment after scaling to 17 shards, is null
    because adding a shard moves every boundary when shards are balanced by row count.
    """
    text_bytes = whole_text("text").cast("binary")
    entries = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    manifest = assign_shards(entries).withColumns(
        {"law": lit("rows"), "grown_shard": lit(None).cast("int")}
    )
    return manifest.select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard", "source"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, with a count and digest of the matched items."""
    overlap = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_cols = size("item_ids").cast("bigint").alias("n_items"), _list_digest(
        col("item_ids")
    ).alias("items_sha256")
    return overlap.select("doc_id", "n_words", "n_hit", *item_cols, "contaminated")


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    return encode_pieces(
        read_table(spark, data_dir, "documents"), round_trip=True
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        _list_digest(col("ids").cast("array<string>")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write the pages to deduplicated WARC archives, then read each page back and verify its digests.

    The archives are temporary unless `archive_dir` is set.
    """
    with Scratch(spark) as scratch:
        output_dir = archive_dir or scratch.path
        write_archives(read_table(spark, data_dir, "pages"), output_dir)
        return extract_pages(read_archives(spark, output_dir, payloads=False))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-kind counts and a digest of each document's PII pattern matches, and all spans as `kind:start:end`."""
    docs = read_table(spark, data_dir, "documents")

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter("pattern_spans", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans_col: str) -> Column:
        return transform(
            spans_col,
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        )

    return detect_pii(docs, fit_corpus_tagger(docs)).select(
        "doc_id",
        *map(count_matches, PII_KINDS),
        _list_digest(format_spans("pattern_spans")).alias("base_sha256"),
        array_join(format_spans("spans"), ",").alias("spans"),
    )


def _list_digest(strings: Column) -> Column:
    return sha2(array_join(strings, ","), 256)
