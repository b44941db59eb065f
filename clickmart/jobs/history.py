"""History table jobs. Every snapshot is appended in full, and readers select the latest row per key."""

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from clickmart.feeds import ARRIVAL_COLUMNS, FEEDS, FEED_NAMES, Feed
from clickmart.functions.numbers import is_in_integers
from clickmart.functions.times import insert_time
from clickmart.plans.marts import MARTS, Mart
from clickmart.plans.quality import keyed_rows
from clickmart.session import run_concurrently, unsorted_writes
from clickmart.sources.inputs import FeedReader
from clickmart.sources.tables import StagedWrite, StagedAppendTable
from clickmart.sources.warehouse import Load, Warehouse


def init_history(warehouse: Warehouse, read_snapshot: FeedReader, load: Load) -> None:
    """Initialize a warehouse from its first snapshot, creating raw tables, empty marts and history.

    Existing history tables are never overwritten. History is written last; if the job is interrupted partway
    through the four tables, `append_history` adds the missing ones.
    """
    for table in map(warehouse.history, FEEDS):
        if table.exists():
            raise FileExistsError(f"There is already a history table at {table.path}.")

    def create_raw_table(feed: Feed) -> None:
        warehouse.raw(feed).replace(
            _filter_by_loads(read_snapshot(feed), load), load.tag
        )

    def create_mart(mart: Mart) -> None:
        mart.table(warehouse).create()

    run_concurrently(warehouse.spark, create_raw_table, FEEDS)
    run_concurrently(warehouse.spark, create_mart, MARTS.values())
    append_history(warehouse, warehouse.read_raw, load)


def append_history(
    warehouse: Warehouse,
    read_snapshot: FeedReader,
    first_load: Load,
    *later_loads: Load,
) -> None:
    """Idempotently append each load's rows to the four history tables, with the load time as `insert_time`.

    Loads are appended in order, each only after the previous one is in all four tables. Each feed is read once
    for all loads. There is no shuffle, and existing history is not scanned.
    """
    loads = (first_load, *later_loads)
    tables = {feed: StagedAppendTable(warehouse.history(feed)) for feed in FEEDS}
    load_timestamp = coalesce(
        *[
            when(col("load_id") == load.load_id, insert_time(load.loaded_at))
            for load in loads
        ]
    )

    def split_by_load(feed: Feed) -> dict[Load, DataFrame | StagedWrite]:
        pending_loads = [load for load in loads if not tables[feed].holds(load.tag)]
        pending_df = _filter_by_loads(read_snapshot(feed), *pending_loads).withColumn(
            "insert_time", load_timestamp
        )
        partitions = tables[feed].split(
            pending_df, "load_id", [load.load_id for load in pending_loads]
        )
        return {
            load: partitions.get(load.load_id, pending_df.limit(0)) for load in loads
        }

    with unsorted_writes(warehouse.spark):
        partitions_by_feed = dict(
            zip(FEEDS, run_concurrently(warehouse.spark, split_by_load, FEEDS))
        )

    def append_load(load: Load, feed: Feed) -> None:
        tables[feed].append(partitions_by_feed[feed][load], load.tag)

    for load in loads:
        run_concurrently(warehouse.spark, partial(append_load, load), FEEDS)


def import_history(warehouse: Warehouse, read_feed: FeedReader) -> None:
    """Import externally stored loads into history, preserving `load_id` and `row_seq`.

    Each feed's import is tagged with a content hash, so reimporting identical data is a no-op and other data is appended.
    """
    import_timestamp = insert_time()

    def import_feed(feed: Feed) -> None:
        source_df = read_feed(feed)
        row_hash = xxhash64(*feed.columns, *ARRIVAL_COLUMNS).cast("decimal(20,0)")
        digest = feed.normalize(source_df).agg(zeroifnull(F.sum(row_hash))).first()[0]
        warehouse.history(feed).append(
            source_df.withColumn("insert_time", import_timestamp),
            f"import-{int(digest) % 2**64:016x}",
        )

    run_concurrently(warehouse.spark, import_feed, FEEDS)


def compact_history(warehouse: Warehouse) -> DataFrame:
    """Deduplicate the history tables to the latest full row per key. Marts are unchanged but cheaper to compute.

    Readers switch to a compacted table only once it is fully written. Returns one row per feed and key, with the
    retained row's `load_id` and `row_seq` and the number of superseded rows as `dropped_cnt`.
    """

    def compact_feed(feed: Feed) -> DataFrame:
        row_struct = struct(*ARRIVAL_COLUMNS, "insert_time", *feed.attributes)
        latest_df = (
            feed.normalize(warehouse.read_history(feed))
            .groupBy(feed.key)
            .agg(F.max(row_struct).alias("last"), (count("*") - 1).alias("dropped_cnt"))
        )
        table = warehouse.history(feed, "dropped_cnt bigint")
        table.replace(latest_df.select(feed.key, "last.*", "dropped_cnt"))
        return table.read()

    compacted_by_feed = dict(
        zip(FEEDS, run_concurrently(warehouse.spark, compact_feed, FEEDS))
    )
    return keyed_rows(compacted_by_feed.get, *ARRIVAL_COLUMNS, "dropped_cnt")


def summarize_stored_loads(warehouse: Warehouse) -> DataFrame:
    """Return `row_cnt`, `key_cnt` and `current_cnt` (keys not superseded by a later load) per feed and load in history."""
    history_df = _read_history_keys(warehouse)
    key_counts_df = (
        history_df.groupBy("feed", "record_key")
        .agg(
            collect_set("load_id").alias("load_ids")
        )  # Set size is bounded by the number of loads
        .withColumn("load_id", explode("load_ids"))
        .groupBy("feed", "load_id")
        .agg(
            count("*").alias("key_cnt"),
            expr("count_if(load_id = array_max(load_ids))").alias("current_cnt"),
        )
    )
    return (
        history_df.groupBy("feed", "load_id")
        .agg(count("*").alias("row_cnt"))
        .join(key_counts_df, ["feed", "load_id"])
    )


def summarize_history_growth(warehouse: Warehouse, loads: Sequence[Load]) -> DataFrame:
    """Return the appended row count and cumulative row and key counts per feed and given load, including empty loads."""
    is_key_group = col("record_key").isNotNull()
    load_stats_df = (
        _read_history_keys(warehouse)
        .groupingSets(
            [["feed", "load_id"], ["feed", "record_key"]],
            "feed",
            "load_id",
            "record_key",
        )
        .agg(
            F.min("load_id").alias("first_load_id"),
            F.max("insert_time").alias("stamp"),
            count("*").alias("size"),
        )
        .groupBy("feed", col("first_load_id").alias("load_id"))
        .agg(
            F.max(when(~is_key_group, col("stamp"))).alias("stamp"),
            F.max(when(~is_key_group, col("size"))).alias("row_cnt"),
            count_if(is_key_group).alias("new_cnt"),
        )
    )

    requested_loads = pa.table(
        {
            "load_id": [load.load_id for load in loads],
            "planned": [load.insert_time for load in loads],
        }
    )
    cumulative_window = Window.partitionBy("feed").orderBy("load_id")
    return (
        warehouse.spark.createDataFrame(
            requested_loads, "load_id bigint, planned timestamp_ntz"
        )
        .withColumn("feed", explode(lit(list(FEED_NAMES))))
        .join(load_stats_df, ["feed", "load_id"], "full")
        .fillna(0)
        .withColumn("history_row_cnt", F.sum("row_cnt").over(cumulative_window))
        .withColumn("history_key_cnt", F.sum("new_cnt").over(cumulative_window))
        .where(col("planned").isNotNull())
        .select(
            "feed",
            "load_id",
            coalesce("stamp", "planned").alias("insert_time"),
            col("row_cnt").alias("appended_cnt"),
            "history_row_cnt",
            "history_key_cnt",
        )
    )


def _read_history_keys(warehouse: Warehouse) -> DataFrame:
    return keyed_rows(
        lambda feed: feed.normalize(warehouse.history(feed).read()),
        "load_id",
        "insert_time",
    )


def _filter_by_loads(df: DataFrame, *loads: Load) -> DataFrame:
    return df.where(is_in_integers("load_id", [load.load_id for load in loads]))
