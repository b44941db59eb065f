"""Incremental ingestion into the warehouse as data arrives, instead of reloading full snapshots."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct
from pyspark.sql.streaming import StreamingQuery

from clickmart.feeds import FEEDS, Feed
from clickmart.functions.times import insert_time
from clickmart.ingest.snapshot import (
    REPORT_SCHEMA,
    get_loaded_rows,
    build_member_report,
    stage_entries,
)
from clickmart.plans.quality import keyed_rows
from clickmart.session import run_concurrently, new_scratch_path
from clickmart.sources.archives import (
    LINE_KEY,
    list_archives,
    unpack_archives,
    unpack_objects,
)
from clickmart.sources.bucket import Bucket
from clickmart.sources.folders import Scratch
from clickmart.sources.inputs import FeedReader
from clickmart.sources.tables import StoredTable
from clickmart.sources.warehouse import Warehouse
from clickmart.streaming.batches import start_foreach_batch


def start_history_ingest(
    warehouse: Warehouse, streams: FeedReader, every: str | None = None
) -> list[StreamingQuery]:
    """Append the raw rows of each of the four streams to its history table, with the batch time as `insert_time`."""

    def start_query(feed: Feed, stream: DataFrame) -> StreamingQuery:
        def write_batch(batch_df: DataFrame, tag: str) -> None:
            warehouse.history(feed).append(
                batch_df.withColumn("insert_time", insert_time()), tag
            )

        return start_foreach_batch(
            stream, write_batch, warehouse.checkpoint(f"history_{feed.name}"), every
        )

    feed_streams = [
        streams(feed) for feed in FEEDS
    ]  # Open all first, so a failure to open leaves no query running.
    return list(map(start_query, FEEDS, feed_streams))


def landed_rows(warehouse: Warehouse, feed: Feed) -> StoredTable:
    """Return the table of typed rows from ingested archives, each with the key of its source line."""
    schema = f"object_key string, member_no bigint, line_no bigint, {feed.schema}"
    return warehouse.table(f"landed/{feed.name}", schema)


def landing_report(warehouse: Warehouse) -> StoredTable:
    """Return the audit table with the load status of each member of the ingested archives."""
    return warehouse.table("audit/landing_report", REPORT_SCHEMA)


def start_archive_ingest(
    warehouse: Warehouse, objects_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Ingest each archive in a stream of objects (`object_key`, `content`) once, using the snapshot load rules."""

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        _ingest_entries(warehouse, unpack_objects(batch_df), tag)

    return start_foreach_batch(
        objects_df, write_batch, warehouse.checkpoint("archive_ingest"), every
    )


def ingest_new_archives(
    warehouse: Warehouse, bucket: Bucket, files_per_batch: int | None = None
) -> None:
    """Ingest each archive in the bucket that has not been loaded yet, using the snapshot load rules.

    Spark's file streams skip empty and hidden files, so new keys are found by listing the bucket. They are recorded
    in `audit/arrivals` before loading, so an interrupted batch resumes with exactly the same archives.
    """
    arrivals = warehouse.table("audit/arrivals", "object_key string, size bigint")
    archives_df = list_archives(warehouse.spark, bucket)
    while True:
        if (tag := arrivals.last_tag()) and not landing_report(warehouse).holds(tag):
            _ingest_entries(
                warehouse, unpack_archives(arrivals.read_latest(1), bucket), tag
            )
        new_df = archives_df.join(arrivals.read(), "object_key", "left_anti")
        if new_df.isEmpty():
            return
        arrivals.append(
            new_df.limit(files_per_batch) if files_per_batch else new_df,
            f"arrival-{uuid.uuid4().hex}",
        )


def watch_bucket(
    warehouse: Warehouse, bucket: Bucket, every: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Poll the bucket with `ingest_new_archives`. The stream is only a timer, so its checkpoint can be temporary."""

    def poll_bucket(tick_df: DataFrame, tag: str) -> None:
        ingest_new_archives(warehouse, bucket, files_per_batch)

    timer_stream = warehouse.spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1
    )
    return start_foreach_batch(
        timer_stream, poll_bucket, new_scratch_path(warehouse.spark, "clock"), every
    )


def _ingest_entries(warehouse: Warehouse, entries_df: DataFrame, tag: str) -> None:
    with Scratch(warehouse.spark) as scratch:
        validated_df = stage_entries(entries_df, scratch)
        report_df = scratch.stage(build_member_report(validated_df))

        def append_feed(feed: Feed) -> None:
            landed_rows(warehouse, feed).append(
                get_loaded_rows(validated_df, report_df, feed), tag
            )

        run_concurrently(entries_df.sparkSession, append_feed, FEEDS)
        landing_report(warehouse).append(report_df, tag)


def landed_keys(warehouse: Warehouse) -> DataFrame:
    """Return the row count and last source line per feed and key. Lines are ordered by object key, not arrival."""
    return (
        keyed_rows(lambda feed: landed_rows(warehouse, feed).read(), *LINE_KEY)
        .groupBy("feed", "record_key")
        .agg(count("*").alias("row_cnt"), F.max(struct(*LINE_KEY)).alias("last"))
        .select("feed", "record_key", "row_cnt", "last.*")
    )
