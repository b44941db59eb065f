"""Data quality reports for the feeds: column profiles, completeness and changes between loads."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    datediff,
    lag,
    length,
    lit,
    max_by,
    posexplode,
    struct,
    to_date,
    when,
    xxhash64,
)

from clickmart.feeds import ARRIVAL_COLUMNS, BROWSER, DEVICE, FEEDS, GEO, LOCATION, Feed
from clickmart.functions.numbers import safe_divide, sum_columns
from clickmart.functions.pages import is_confirmation
from clickmart.operators.relational import union_all
from clickmart.plans.clickstream import Clickstream
from clickmart.sources.inputs import FeedReader


def keyed_rows(read_feed: FeedReader, *columns: str) -> DataFrame:
    """Union all four feeds into one DataFrame with `feed`, `record_key` and the given `columns`."""
    return union_all(
        read_feed(feed).selectExpr(
            f"'{feed.name}' AS feed", f"{feed.key} AS record_key", *columns
        )
        for feed in FEEDS
    )


def row_hash(feed: Feed) -> Column:
    """Return a 64-bit hash of a row's business columns. Expects defaults to be filled already.

    Each column is hashed separately, seeded by the preceding columns, so swapped or shifted values hash differently.
    """
    return xxhash64(*feed.columns)


def _hash_history_rows(clickstream: Clickstream) -> DataFrame:
    return keyed_rows(
        lambda feed: clickstream.history(feed).withColumn("row_hash", row_hash(feed)),
        *ARRIVAL_COLUMNS,
        "row_hash",
    )


def row_fingerprints(clickstream: Clickstream) -> DataFrame:
    """Return the `row_hash` of every delivered row, including superseded rows and dropping exact duplicates."""
    return (
        _hash_history_rows(clickstream)
        .select("feed", *ARRIVAL_COLUMNS, "record_key", "row_hash")
        .distinct()
    )


def source_column_profile(clickstream: Clickstream) -> DataFrame:
    """Profile nulls, empty strings, cardinality, skew and maximum length for each business column in the raw feeds."""
    value, count = col("value"), col("count")
    is_not_null = value.isNotNull()
    return (
        union_all(_value_counts(clickstream.delivered(feed), feed) for feed in FEEDS)
        .groupBy("feed", "column_name")
        .agg(
            F.sum(count).alias("row_cnt"),
            F.sum(when(~is_not_null, count)).alias("null_cnt"),
            F.sum(when(value == "", count).otherwise(0)).alias("empty_cnt"),
            F.count(value).alias("distinct_cnt"),
            F.max(when(is_not_null, count).otherwise(0)).alias("top_cnt"),
            F.max(when(col("is_text"), length(value)))
            .cast("bigint")
            .alias("max_length"),
        )
    )


def _value_counts(df: DataFrame, feed: Feed) -> DataFrame:
    """Count value frequencies per column in a single scan. Zero-count rows preserve the columns of an empty feed."""
    values = array(*[col(name).cast("string") for name in feed.columns])
    counts = (
        df.select(posexplode(values).alias("place", "value"))
        .groupBy("place", "value")
        .count()
    )
    zero_counts = df.sparkSession.range(len(feed.columns), numPartitions=1).selectExpr(
        "id AS place", "0 AS count"
    )
    return counts.unionByName(zero_counts, allowMissingColumns=True).select(
        lit(feed.name).alias("feed"),
        lit(feed.columns)[col("place")].alias("column_name"),
        lit([field_type.sql_type == "string" for field_type in feed.fields.values()])[
            col("place")
        ].alias("is_text"),
        "value",
        "count",
    )


def load_change_report(clickstream: Clickstream) -> DataFrame:
    """Count new, changed, unchanged and absent keys per feed and load, comparing rows by `row_hash`."""
    current_hash = col("state")
    previous_hash = col("previous")
    key_versions = (
        _hash_history_rows(clickstream)
        .groupBy("feed", "record_key", "load_id")
        .agg(
            F.count("*").alias("row_cnt"), max_by("row_hash", "row_seq").alias("state")
        )
        .withColumn(
            "previous",
            lag(current_hash).over(
                Window.partitionBy("feed", "record_key").orderBy("load_id")
            ),
        )
    )
    load_counts = key_versions.groupBy("feed", "load_id").agg(
        *sum_columns("row_cnt"),
        count_if(previous_hash.isNull()).alias("new_cnt"),
        count_if(previous_hash != current_hash).alias("changed_cnt"),
        count_if(previous_hash == current_hash).alias("unchanged_cnt"),
    )
    cumulative_key_cnt = F.sum("new_cnt").over(
        Window.partitionBy("feed").orderBy("load_id")
    )
    return load_counts.withColumn(
        "absent_cnt",
        cumulative_key_cnt - col("new_cnt") - col("changed_cnt") - col("unchanged_cnt"),
    )


def late_arrival_report(clickstream: Clickstream, load_runs: DataFrame) -> DataFrame:
    """Count newly arrived events per event date and load, with the date's cumulative completeness after each load."""
    events = (
        clickstream.history(BROWSER)
        .groupBy("event_id")
        .agg(
            max_by(to_date("event_timestamp"), struct(*ARRIVAL_COLUMNS)).alias(
                "event_date"
            ),
            F.min("load_id").alias("load_id"),
        )
    )
    date_window = Window.partitionBy("event_date")
    complete_share = safe_divide(
        F.sum("event_cnt").over(date_window.orderBy("load_id")),
        F.sum("event_cnt").over(date_window),
    )
    return (
        events.groupBy("event_date", "load_id")
        .agg(F.count("*").alias("event_cnt"))
        .join(load_runs, "load_id", "left")
        .select(
            "event_date",
            "load_id",
            "event_cnt",
            datediff(to_date("loaded_at"), "event_date").alias("delay_days"),
            complete_share.alias("complete_share"),
        )
    )


def join_loss_audit(clickstream: Clickstream) -> DataFrame:
    """Count daily events by which of the four feeds have a matching row, to show what the marts' inner joins drop."""
    events = clickstream.events.join(clickstream.current(LOCATION), "event_id", "full")
    # Pre-aggregate by click and day so that bot traffic and null click IDs cannot skew the joins.
    counts = events.groupBy(
        "click_id",
        "event_date",
        col("click_id").isNotNull().alias("has_browser"),
        col("page_url_path").isNotNull().alias("has_location"),
    ).agg(
        F.count("*").alias("event_cnt"),
        count_if(is_confirmation()).alias("confirm_cnt"),
    )
    for feed, flag in ((DEVICE, "has_device"), (GEO, "has_geo")):
        feed_keys = (
            clickstream.history(feed)
            .select("click_id")
            .distinct()
            .withColumn(flag, lit(True))
        )
        counts = counts.join(feed_keys, "click_id", "left").fillna({flag: False})
    flags = ("has_browser", "has_location", "has_device", "has_geo")
    return counts.groupBy("event_date", *flags).agg(
        *sum_columns("event_cnt", "confirm_cnt")
    )
