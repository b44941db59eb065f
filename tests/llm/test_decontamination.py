"""Tests that benchmark contamination is detected regardless of case and punctuation. All questions are synthetic."""

import random

from pyspark.sql.functions import lit

from clickmart.llm import queries
from clickmart.llm.decontamination import find_contamination
from tests.compare import assert_matches_sql, assert_rows
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_df,
    make_docs_df,
    prose,
    store,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def test_hit_spans_are_offsets_into_original_text(spark):
    item = (7, "Which café serves the best green tea?", "Café Zoë")
    benchmark = make_df(
        spark,
        [item, item, (None, None, "loose end")],
        "item_id int, question string, answer string",
    )
    text = (
        f"\U0001f9ee… WHICH  café,\nserves -- the best! Not cafés Zoë but (café Zoë)."
    )
    text += f" {prose(1, 200_000)} Loose end"
    docs = make_df(spark, [(None, text)] * 2).withColumn("n_hit", lit("clash"))
    row, duplicate_row = find_contamination(
        docs, benchmark, window_words=4, item_texts=("question", "answer")
    ).collect()
    passages = [text[start:end] for start, end in row.hit_spans]
    assert passages == ["WHICH  café,\nserves -- the best", "café Zoë", "Loose end"]
    assert (row.n_hit, row.item_ids, row.contaminated) == (
        9,
        ["7"],
        True,
    ) and duplicate_row == row


def test_overlapping_and_nested_windows(spark, tmp_path):
    rng = random.Random(3)

    def make_random_text(word_cnt: int) -> str:
        return "".join(
            rng.choice(["a", "A", "é", "1"]) + rng.choice(" _,\n")
            for _ in range(word_cnt)
        )

    items = [
        make_random_text(word_cnt)
        for word_cnt in (4, 5, 6, 9, 10, 11, 30, 30, 60, 60, 60, 0)
    ] + [None, "?!"]
    store(tmp_path, "benchmark", list(enumerate(items)), ITEMS_SCHEMA)
    store(
        tmp_path,
        "documents",
        list(enumerate([*map(make_random_text, range(200)), *items, *EDGE_CASE_TEXTS])),
        DOCS_SCHEMA,
    )
    assert_matches_sql(
        queries.benchmark_overlap(spark, str(tmp_path)),
        "benchmark_overlap",
        str(tmp_path),
    )


def test_benchmark_overlap_matches_sql(spark, small_dir):
    assert_matches_sql(
        queries.benchmark_overlap(spark, small_dir), "benchmark_overlap", small_dir
    )


def test_empty_tables(spark):
    result_df = find_contamination(
        make_docs_df(spark, ["some words", None]), make_df(spark, [], ITEMS_SCHEMA)
    )
    assert_rows(
        result_df.drop("text"), [(0, [], 2, 0, [], False), (1, [], 0, 0, [], False)]
    )
    assert (
        find_contamination(
            make_docs_df(spark, []), make_df(spark, [(1, "a question")], ITEMS_SCHEMA)
        ).collect()
        == []
    )


def test_multi_pass_result_matches_single_pass(spark):
    words = prose(1, 200).split()
    benchmark = make_df(
        spark,
        [
            (start, " ".join(words[start : start + 12]))
            for start in (0, 5, 9, 40, 52, 100, 188)
        ],
        ITEMS_SCHEMA,
    )
    docs = make_docs_df(spark, [prose(1, 200), prose(1, 50), prose(2), None])
    single_pass_rows = find_contamination(docs, benchmark).collect()
    assert sorted(row.n_hit for row in single_pass_rows) == [0, 0, 31, 69]
    assert_rows(
        find_contamination(docs, benchmark, bytes_per_pass=150), single_pass_rows
    )
