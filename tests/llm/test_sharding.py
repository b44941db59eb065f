"""Tests that shards are evenly sized, have contiguous slots and preserve the overall source distribution."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from clickmart.llm import queries
from clickmart.llm.sharding import assign_shards
from tests.compare import assert_rows
from tests.llm.corpora import make_df, store

SCHEMA = "doc_id bigint, source string"
SOURCE_SIZES = {"hot": 3000, "middling": 701, "rare": 16, None: 97}
ROWS = list(
    enumerate(source for source, size in SOURCE_SIZES.items() for _ in range(size))
)


def assert_balanced_and_contiguous(rows: list, num_shards: int) -> None:
    slots = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert (
        sum(map(len, slots)) == len(rows)
        and max(map(len, slots)) - min(map(len, slots)) <= 1
    )
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)


def test_shards_and_half_shards_are_stratified_by_source(spark):
    rows = assign_shards(make_df(spark, ROWS, SCHEMA)).collect()
    assert_rows([(row.doc_id, row.source) for row in rows], ROWS)
    assert_balanced_and_contiguous(rows, 16)
    for slot_limit, num_parts in ((len(ROWS), 16), (len(ROWS) // 32, 32)):
        counts = Counter(
            (row.shard, row.source) for row in rows if row.slot < slot_limit
        )
        assert all(
            abs(counts[shard, name] - SOURCE_SIZES[name] / num_parts) < 3
            for shard in range(16)
            for name in SOURCE_SIZES
        )


def test_assignment_depends_on_seed_not_partitioning(spark, settings):
    docs_df = make_df(spark, ROWS, SCHEMA)
    baseline = set(assign_shards(docs_df).collect())
    settings({"spark.sql.shuffle.partitions": "3"})
    assert set(assign_shards(docs_df.repartition(5)).collect()) == baseline
    assert len(set(assign_shards(docs_df, seed=7).collect()) & baseline) < 20


@pytest.mark.parametrize(
    "rows", [[], [(1, "a")] * 3, [(None, None)] * 40 + [(i, str(i)) for i in range(45)]]
)
def test_handles_small_inputs_duplicates_and_nulls(spark, rows):
    docs_df = make_df(spark, rows, SCHEMA).withColumns(
        {name: lit("clash") for name in ("shard", "count", "rank")}
    )
    sharded_rows = assign_shards(docs_df, 7).collect()
    assert [(row["count"], row.rank) for row in sharded_rows] == [
        ("clash", "clash")
    ] * len(rows)
    assert_balanced_and_contiguous(sharded_rows, 7)


def test_manifest_reports_sizes_in_bytes(spark, tmp_path):
    rows = [(1, None, None), (2, "123456789", "a"), (3, "é" * 10**6, "a")]
    store(tmp_path, "documents", rows, "doc_id bigint, text string, source string")
    manifest = sorted(queries.stratified_shards(spark, str(tmp_path)).collect())
    assert [row.size for row in manifest] == [1, 10, 2_000_001]
    assert {(row.law, row.grown_shard) for row in manifest} == {("rows", None)}
    assert [row.text_crc32 for row in manifest[:2]] == [0, 0xCBF43926]
