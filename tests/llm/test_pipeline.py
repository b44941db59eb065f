"""Tests that each pipeline stage is applied and clean documents pass through unchanged. The corpus is synthetic."""

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.compare import assert_rows
from tests.llm.corpora import prose, store, tokenizer_path

DOCUMENTS_SCHEMA = "doc_id bigint, text string, n_chars bigint, keep string, doc string, contaminated int"


def make_document_rows(docs: list[tuple]) -> list[tuple]:
    return [(doc_id, text, len(text or ""), "clash", None, 1) for doc_id, text in docs]


def write_inputs(
    data_dir, docs: list[tuple], labels: list[tuple], benchmark_items: list[tuple]
) -> str:
    store(data_dir, "documents", make_document_rows(docs), DOCUMENTS_SCHEMA)
    store(data_dir, "labels", labels, "doc_id bigint, quality int")
    store(data_dir, "benchmark", benchmark_items, "item_id bigint, text string")
    return str(data_dir)


def test_each_stage_affects_only_its_target_documents(spark, tmp_path):
    question = prose(900, 15)
    clean = [(doc_id, prose(doc_id)) for doc_id in range(200)]
    clean += [(200, None), (201, ""), (None, prose(202)), (203, prose(203, 9000))]
    low_quality = [
        (300 + i, prose(300 + i).upper().replace(" ", "!! ")) for i in range(40)
    ]
    duplicates = [clean[0], (400, prose(1)), (401, prose(2) + " ka lo")]
    contaminated = [(500, f"{prose(500)} {question}. {prose(501)}")]
    pii, redacted = (
        [(600, f"{prose(600)} {value} {prose(601)}")]
        for value in ("ann@example.org", "<EMAIL>")
    )
    labels = [(doc_id, 1) for doc_id in range(100)] + [
        (doc_id, 0) for doc_id, _ in low_quality
    ]
    data_dir = write_inputs(
        tmp_path,
        clean + low_quality + duplicates + contaminated + pii,
        labels,
        [(1, question)],
    )

    result_df = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out")
    expected = [
        clean + duplicates + contaminated + pii,
        clean + contaminated + pii,
        clean + pii,
        clean + redacted,
    ]
    for (stage_name, _), docs in zip(corpus_pipeline.STAGES, expected):
        assert_rows(
            spark.read.parquet(f"{tmp_path}/out/{stage_name}"), make_document_rows(docs)
        )
    tokenizer = SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    assert_rows(
        result_df.select("doc_id", "ids"),
        [(doc_id, tokenizer.encode(text or "")) for doc_id, text in expected[-1]],
    )


def test_empty_inputs(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_inputs(tmp_path, [], [], [])).collect() == []
    )
