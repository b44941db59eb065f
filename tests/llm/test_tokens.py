"""Tests that token counts and SentencePiece IDs exactly match the reference tokenizer libraries."""

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from clickmart.llm import queries
from clickmart.llm.pieces import decode_pieces, encode_pieces
from clickmart.llm.token_counts import count_tokens
from tests.compare import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_df,
    random_texts,
    make_long_texts,
    make_docs_df,
    read_parquet_rows,
    tokenizer_path,
)

TEXTS = EDGE_CASE_TEXTS + random_texts(2000) + make_long_texts()


@pytest.fixture(scope="module")
def byte_library():
    return Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def piece_library():
    return SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))


def test_token_counts_match_reference_for_edge_case_and_long_texts(spark, byte_library):
    counts_df = count_tokens(
        make_docs_df(spark, TEXTS).withColumn("n_tokens", lit("clash"))
    )
    texts = [text or "" for text in TEXTS]
    expected = [
        (doc_id, len(text.encode()), len(byte_library.encode(text)))
        for doc_id, text in enumerate(texts)
    ]
    assert_rows(counts_df.select("doc_id", "n_bytes", "n_tokens"), expected)


def test_token_counts_query_matches_reference(spark, small_dir, byte_library):
    docs = read_parquet_rows(small_dir, "documents")
    counts = map(len, byte_library.encode_batch([doc["text"] for doc in docs]))
    expected = [
        (doc["doc_id"], len(doc["text"].encode()), count, count > 1024)
        for doc, count in zip(docs, counts)
    ]
    assert_rows(queries.token_counts(spark, small_dir), expected)


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(make_docs_df(spark, []), tokenizer_path("word_bpe_49k.json"))


def test_pieces_match_reference_for_edge_case_and_long_texts(spark, piece_library):
    round_trip_df = decode_pieces(
        encode_pieces(make_docs_df(spark, TEXTS).withColumn("ids", lit("clash")))
    )
    expected_ids = piece_library.encode([text or "" for text in TEXTS])
    expected = [
        (doc_id, ids, piece_library.decode(ids))
        for doc_id, ids in enumerate(expected_ids)
    ]
    assert_rows(round_trip_df.select("doc_id", "ids", "decoded"), expected)


def test_decoding_random_ids_matches_reference(spark, piece_library):
    rng = np.random.default_rng(0)
    id_lists = [
        rng.integers(high, size=rng.integers(8)).tolist()
        for high in (4, 300, 600, 32_000) * 200
    ]
    decoded_df = decode_pieces(
        make_df(spark, [(ids,) for ids in id_lists], "ids array<int>")
    )
    assert_rows(decoded_df, [(ids, piece_library.decode(ids)) for ids in id_lists])


def test_decodes_null_and_unknown_ids(spark, piece_library):
    word_ids = piece_library.encode("word")
    ids_df = make_df(
        spark,
        [(0, None), (1, [None, *word_ids]), (2, [-1]), (3, [10**12])],
        "no int, ids array<bigint>",
    )
    assert_rows(
        decode_pieces(ids_df).drop("ids"),
        [(0, ""), (1, "word"), (2, " ⁇ "), (3, " ⁇ ")],
    )


def test_piece_round_trip_query_matches_reference(spark, small_dir, piece_library):
    def expected_row(doc: dict) -> tuple:
        ids = piece_library.encode(doc["text"])
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), piece_library.decode(ids))
        )
        return doc["doc_id"], len(ids), *digests

    assert_rows(
        queries.piece_round_trip(spark, small_dir),
        map(expected_row, read_parquet_rows(small_dir, "documents")),
    )


@pytest.mark.parametrize("texts", [[], [None], ["", ""]])
def test_empty_and_null_inputs(spark, texts):
    result_df = encode_pieces(count_tokens(make_docs_df(spark, texts)), round_trip=True)
    assert_rows(
        result_df.select("n_tokens", "ids", "decoded"), [(0, [], "")] * len(texts)
    )
