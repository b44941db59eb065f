"""Test that table writes are atomic and that jobs stage intermediate results in the shared checkpoint directory."""

import time
from pathlib import Path
from types import SimpleNamespace

import pyarrow.dataset as ds
import pytest

from clickmart.session import run_concurrently, new_scratch_path, get_checkpoint_dir
from clickmart.sources.folders import Folder, Scratch
from clickmart.sources.live import KeyedTable, LiveTable, merge_by_sum
from tests.compare import assert_rows
from tests.stops import stopped_at


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_folder_listing_preserves_special_characters(spark, tmp_path):
    names, folder = [
        "_COMPLETE",
        "a b%20c",
        "line\nbreak",
        "part=2025-03-01",
        "x,y#z?",
    ], Folder(spark, tmp_path)
    assert folder.names() == folder.names("missing") == []
    for name in names:
        (tmp_path / name).mkdir()
    assert sorted(folder.names()) == names


def test_unwritten_table_reads_as_empty(warehouse):
    table = warehouse.table("t", "id bigint")
    assert not table.exists()
    assert table.read().dtypes == [("id", "bigint")] and ids(table.read()) == []


def test_interrupted_overwrite_preserves_existing_rows(spark, warehouse):
    table = warehouse.table("t", "id bigint")
    table.replace(spark.range(2))
    snapshot_df = table.read()
    with stopped_at("t"):
        table.replace(spark.range(5))
    assert ids(table.read()) == [0, 1]

    table.replace(spark.range(7, 9))
    assert ids(table.read()) == [7, 8]
    assert ids(snapshot_df) == [0, 1]


def test_tagged_append_is_idempotent_after_overwrite(spark, warehouse):
    table = warehouse.table("t", "id bigint")
    with stopped_at("t"):
        table.append(spark.range(2), "load-1")
    table.append(spark.range(2), "load-1")
    table.append(spark.range(1), "load-11")
    table.replace(table.read())
    table.append(spark.range(2), "load-1")
    assert ids(table.read()) == [0, 0, 1]


def test_replace_partitions_overwrites_or_clears_only_listed_partitions(
    spark, warehouse
):
    table = warehouse.table("t", "id bigint, tens bigint", partition_by="tens")
    df = spark.range(0, 30, 5).selectExpr("id", "id div 10 AS tens")
    table.replace_partitions(df, [0, 1, 2])
    table.replace_partitions(df.where("id = 15"), [1, 2])
    assert ids(table.read()) == [0, 5, 15]
    assert ids(table.read([1, 2, 3])) == [15]
    assert list(table.superseded_files()) == [
        f"{table.path}/00000001-append/part={tens}" for tens in (1, 2)
    ]


def test_tagged_append_is_idempotent_after_superseded_files_are_deleted(
    spark, warehouse
):
    table = warehouse.table("history/t", "id bigint")
    table.append(spark.range(2), "load-1")
    table.replace(table.read())
    commit = table.prepare(spark.range(5))
    superseded_paths = list(map(Path, warehouse.superseded_files()))
    assert {path.parent.name for path in superseded_paths} == {"00000001-append-load-1"}
    for path in superseded_paths:
        path.unlink()

    table.append(spark.range(2), "load-1")
    assert ids(table.read()) == [0, 1]
    commit()
    assert ids(table.read()) == [0, 1, 2, 3, 4]


def test_compaction_merges_small_batches_without_rewriting_large_batch(
    spark, warehouse
):
    live_table = LiveTable(
        warehouse.table("t", "id bigint, n bigint"),
        merge_by_sum("n"),
        batches_per_fold=3,
    )
    live_table.apply(spark.range(50_000).selectExpr("id", "1 AS n"), "large")
    (large_batch_dir,) = live_table.table.live_folders()
    for batch_id in range(5):
        for _ in range(2):
            live_table.apply(
                spark.range(2).selectExpr("id", "id AS n"), f"batch-{batch_id}"
            )
        assert (
            live_table.table.live_folders()[0] == large_batch_dir
            and len(live_table.table.live_folders()) <= 3
        )
    assert_rows(live_table.read().groupBy("n").count(), [(1, 49_999), (6, 1)])


def test_selective_key_lookup_skips_most_row_groups(spark, warehouse, settings):
    settings({"parquet.block.size": "16384"})
    keyed_table = KeyedTable(
        warehouse, "t", "id bigint, n bigint", "id", merge_by_sum("n")
    )
    keyed_table.apply(spark.range(300_000).selectExpr("id", "1 AS n"), "large")
    settings({"spark.sql.adaptive.enabled": "false"})
    matched_df = keyed_table.matching(spark.range(20))
    assert_rows(matched_df, [(key, 1) for key in range(20)])

    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    row_group_sizes = [
        group.num_rows
        for file in ds.dataset(keyed_table.table.path).get_fragments()
        for group in file.row_groups
    ]
    assert "parquet" in scan.nodeName()
    # Each key's bucket may span two row groups.
    assert (
        scan.metrics().apply("numOutputRows").value()
        <= 20 * 2 * max(row_group_sizes)
        < sum(row_group_sizes) / 10
    )


def test_failure_cancels_concurrent_jobs(spark):
    def run_failing_job(row_count: int) -> None:
        spark.range(row_count, numPartitions=1).selectExpr(
            "bit_xor(xxhash64(id))"
        ).collect()
        raise LookupError

    start = time.monotonic()
    with pytest.raises(LookupError):
        run_concurrently(spark, run_failing_job, [10**11, 1])
    assert time.monotonic() - start < 30


def test_scratch_dir_is_created_under_checkpoint_dir_and_cleaned_up(spark):
    with Scratch(spark) as scratch:
        assert scratch.path.startswith(get_checkpoint_dir(spark))
        assert ids(scratch.stage(spark.range(2))) == [0, 1]
        assert scratch.names()
    assert not scratch.names()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=spark_context), "scratch"
        )
