"""Pipeline from raw documents to token ids: filter by quality, deduplicate, decontaminate, redact and encode.

Each stage takes the previous stage's output and the data directory containing `labels` and `benchmark`. All stages
except the last preserve their input columns. Every stage returns an empty table for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from clickmart.llm.decontamination import find_contamination
from clickmart.llm.jaccard import drop_near_duplicates
from clickmart.llm.pieces import encode_pieces
from clickmart.llm.pii import fit_corpus_tagger, redact_pii
from clickmart.llm.quality import classify_quality
from clickmart.llm.tables import read_table
from clickmart.session import new_scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Importance-sample documents resembling those labelled high quality. Null and empty texts get a neutral weight."""
    return (
        classify_quality(_nest_source_row(docs), read_table(spark, sf_dir, "labels"))
        .where("keep")
        .select("doc.*")
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row of each group that shares 80% of five-word shingles. Texts with no words are kept."""
    return drop_near_duplicates(_nest_source_row(docs)).select("doc.*")


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item. Null and empty texts are kept."""
    flagged_df = find_contamination(
        _nest_source_row(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.where(~col("contaminated")).select("doc.*")


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update `n_chars`. Documents with no PII or a null text are unchanged."""
    redacted_doc = col("doc").withField("text", col("redacted"))
    if "n_chars" in docs.columns:
        redacted_doc = redacted_doc.withField(
            "n_chars", length("redacted").cast(docs.schema["n_chars"].dataType)
        )
    doc = when(col("redacted").isNull(), col("doc")).otherwise(redacted_doc)
    return (
        redact_pii(_nest_source_row(docs), fit_corpus_tagger(docs))
        .select(doc.alias("doc"))
        .select("doc.*")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with SentencePiece `ids` and their count, `n_tokens`. Null and empty texts yield no tokens."""
    return (
        encode_pieces(docs)
        .withColumn("n_tokens", size("ids").cast("bigint"))
        .drop("text")
    )


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("piece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, and return the final output.

    Each stage is written as Parquet under its name in `output_dir`, which defaults to a new shared scratch path.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def _nest_source_row(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the full row as `doc`, so added columns cannot overwrite source columns."""
    return docs.select("doc_id", "text", struct("*").alias("doc"))
