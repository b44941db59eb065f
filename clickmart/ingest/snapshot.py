"""Full snapshot load from the source bucket into the four raw tables."""

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat,
    count_if,
    lit,
    struct,
    when,
    xxhash64,
)

from clickmart.feeds import FEEDS, FEED_NAMES, Feed
from clickmart.ingest.loads import register_load
from clickmart.ingest.parsing import validate_lines
from clickmart.operators.joins import lookup_join
from clickmart.operators.sequences import with_prefix_sum
from clickmart.session import run_concurrently, unsorted_writes
from clickmart.sources.archives import (
    LINE_KEY,
    MEMBER_KEY,
    is_member_header,
    unpack_bucket,
)
from clickmart.sources.bucket import Bucket
from clickmart.sources.folders import Scratch
from clickmart.sources.warehouse import Warehouse

REPORT_SCHEMA = "object_key string, member_no bigint, feed string, status string, row_cnt bigint, detail string"
STATUS_LOADED = "loaded"

log = logging.getLogger(__name__)


class RejectedMembersError(Exception):
    """Raised when a strict load rejects one or more archive members."""


def stage_entries(entries_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Unpack and parse each archive once, staging the parsed columns for the report and the four raw tables.

    The output is partitioned by `known_feed` (null for unknown feeds), so each table reads only its own partition.
    """
    validated_df = (
        validate_lines(entries_df)
        .withColumn("digest", xxhash64(*LINE_KEY, "line"))
        .drop("line", "member_name")
    )
    known_feed = when(col("feed").isin(*FEED_NAMES), col("feed"))
    with unsorted_writes(entries_df.sparkSession):
        return scratch.stage_partitioned(
            validated_df.withColumn("known_feed", known_feed), "known_feed"
        )


def build_member_report(validated_df: DataFrame) -> DataFrame:
    """Return one row per archive member with the `REPORT_SCHEMA` columns, `last_line_no` and a `digest` of its lines."""
    first_invalid_line = F.min(
        when(
            ~is_member_header() & col("reason").isNotNull(), struct("line_no", "reason")
        )
    )
    members_df = validated_df.groupBy(*MEMBER_KEY, "feed").agg(
        F.max("error").alias("error"),
        first_invalid_line.alias("bad"),
        count_if(~is_member_header()).alias("line_cnt"),
        F.max("line_no").alias("last_line_no"),
        bit_xor("digest").alias("digest"),
    )
    status = (
        when(col("error").isNotNull(), "unreadable")
        .when(~col("feed").isin(*FEED_NAMES), "unknown_feed")
        .when(col("bad").isNotNull(), "bad_lines")
        .otherwise(STATUS_LOADED)
    )
    rejection_detail = concat(
        "bad.reason", lit(" in line "), col("bad.line_no").cast("string")
    )
    return members_df.select(
        *MEMBER_KEY,
        "feed",
        status.alias("status"),
        when(status == STATUS_LOADED, col("line_cnt")).otherwise(0).alias("row_cnt"),
        coalesce("error", rejection_detail).alias("detail"),
        "last_line_no",
        "digest",
    )


def get_loaded_rows(
    validated_df: DataFrame, members_df: DataFrame, feed: Feed
) -> DataFrame:
    """Return typed rows from the loaded members of `feed`, with defaults filled and member columns joined in."""
    lines_df = validated_df.where(
        (col("known_feed") == feed.name) & ~is_member_header()
    )
    loaded_members_df = members_df.where(
        (col("feed") == feed.name) & (col("status") == STATUS_LOADED)
    )
    return lookup_join(
        feed.normalize(lines_df.select(*LINE_KEY, *feed.columns)),
        loaded_members_df,
        MEMBER_KEY,
    )


def load_raw_snapshot(
    spark: SparkSession,
    source: str | os.PathLike | Bucket,
    warehouse_dir: str | os.PathLike,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the four raw tables with the contents of the `*.zip` files under `source`.

    Rejected archive members are skipped entirely; with `strict`, the load fails instead, before anything is
    written. A feed with no archives gets an empty table. The load is idempotent: rerunning it on the same
    bucket only completes missing writes. Returns the stored report, with one row per member.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    with Scratch(spark) as scratch:
        validated_df = stage_entries(unpack_bucket(spark, Bucket.at(source)), scratch)
        members_df = scratch.stage(
            with_prefix_sum(
                build_member_report(validated_df),
                MEMBER_KEY,
                "lines_before",
                col("last_line_no"),
            )
        )

        is_loaded = col("status") == STATUS_LOADED
        loaded_digest = bit_xor(when(is_loaded, col("digest")))
        rejected_cnt, digest = members_df.agg(
            count_if(~is_loaded), loaded_digest
        ).first()
        if rejected_cnt and strict:
            first_rejected = (
                members_df.where(~is_loaded)
                .orderBy(*MEMBER_KEY)
                .select(*MEMBER_KEY, "status", "detail")
                .first()
            )
            raise RejectedMembersError(
                f"{rejected_cnt} members cannot be loaded. The first is {first_rejected.asDict()}."
            )

        load = register_load(warehouse, digest or 0)

        def overwrite_raw_table(feed: Feed) -> None:
            arrival_columns = {
                "load_id": lit(load.load_id),
                "row_seq": col("lines_before") + col("line_no"),
            }
            warehouse.raw(feed).replace(
                get_loaded_rows(validated_df, members_df, feed).withColumns(
                    arrival_columns
                ),
                load.tag,
            )

        run_concurrently(spark, overwrite_raw_table, FEEDS)
        report_table = warehouse.table("audit/load_report", REPORT_SCHEMA)
        report_table.replace(members_df)
    if rejected_cnt:
        log.warning(
            "Load %d left out %d members; see %s.",
            load.load_id,
            rejected_cnt,
            report_table.path,
        )
    return report_table.read()
