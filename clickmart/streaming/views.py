"""Live page views and their aggregates, updated incrementally for late data and corrections.

Each aggregation job also stores the views it has counted, so it can retract a view when a correction replaces it.
Within a batch, each table is written before the tables that its deltas were computed from. Whichever write is
interrupted, the replay therefore sees the same inputs for the tables that have not been written yet.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, struct, when, xxhash64
from pyspark.sql.streaming import StreamingQuery

from clickmart.feeds import ARRIVAL_COLUMNS, BROWSER, LOCATION, Feed
from clickmart.functions.pages import FUNNEL_COLUMNS, funnel_conditions
from clickmart.functions.times import hour_start
from clickmart.operators.relational import latest_by_key
from clickmart.plans.clickstream import (
    count_confirmations,
    attribute_purchases,
    count_page_views,
)
from clickmart.sources.folders import Scratch
from clickmart.sources.inputs import FeedReader
from clickmart.sources.live import KeyedTable, LiveTable, merge_by_sum
from clickmart.sources.warehouse import Warehouse
from clickmart.streaming.batches import (
    only_in_this_batch,
    start_stateful_foreach_batch,
    with_batch_timestamp,
)

_VIEW_SCHEMA = (
    "event_id string, click_id string, event_timestamp timestamp_ntz, dt_hour timestamp_ntz, browser_name string, "
    "page_url_path string, utm_source string, utm_campaign string, version array<bigint>"
)
_SUM_FUNNEL = merge_by_sum("view_cnt", *FUNNEL_COLUMNS)
_SUM_TALLIES = merge_by_sum("view_cnt")
_SUM_PURCHASES = merge_by_sum("purchase_cnt", "click_cnt")


def view_updates(streams: FeedReader) -> DataFrame:
    """Return a stream of newly joined (`is_new`) or possibly corrected views, with a non-decreasing `version`.

    A stream-stream join would pair every version of one side with every version of the other. This aggregation keeps
    only the latest record of each side per event in state, however far apart they arrive. The state is also used to
    filter out redeliveries of events whose values have never changed.
    """

    def read_side(feed: Feed, side: str, *columns: str) -> DataFrame:
        return feed.normalize(streams(feed)).select(
            "event_id", struct(*ARRIVAL_COLUMNS, *columns).alias(side)
        )

    def is_first_arrival(side: str) -> Column:
        return only_in_this_batch(col(side).isNotNull())

    def has_changed(side: str) -> Column:
        payload_hash = when(
            col(side).isNotNull(), xxhash64(col(side).dropFields(*ARRIVAL_COLUMNS))
        )
        return F.min(payload_hash) != F.max(payload_hash)

    browser_df = read_side(
        BROWSER, "browser", "click_id", "event_timestamp", "browser_name"
    )
    location_df = read_side(
        LOCATION, "location", "page_url_path", "utm_source", "utm_campaign"
    )
    version = array(
        *[
            col(side)[column]
            for side in ("browser", "location")
            for column in ARRIVAL_COLUMNS
        ]
    )
    return (
        with_batch_timestamp(
            browser_df.unionByName(location_df, allowMissingColumns=True)
        )
        .groupBy("event_id")
        .agg(
            F.max("browser").alias("browser"),
            F.max("location").alias("location"),
            (is_first_arrival("browser") | is_first_arrival("location")).alias(
                "is_new"
            ),
            (has_changed("browser") | has_changed("location")).alias("has_varied"),
        )
        .where(
            "browser IS NOT NULL AND location IS NOT NULL AND (is_new OR has_varied)"
        )
        .select(
            "event_id", "browser.*", "location.*", version.alias("version"), "is_new"
        )
        .drop(*ARRIVAL_COLUMNS)
        .withColumn("dt_hour", hour_start())
    )


def live_views(warehouse: Warehouse, name: str = "page_views") -> KeyedTable:
    """Return the table holding the latest version of each page view."""
    keep_latest = partial(latest_by_key, keys=["event_id"], order=["version"])
    return KeyedTable(warehouse, f"live/{name}", _VIEW_SCHEMA, "event_id", keep_latest)


def start_page_views(
    warehouse: Warehouse, streams: FeedReader, every: str | None = None
) -> StreamingQuery:
    """Start the query that upserts page views into `live_views`."""
    updates_df = view_updates(streams).drop("is_new")
    return start_stateful_foreach_batch(
        updates_df,
        live_views(warehouse).apply,
        warehouse.checkpoint("page_views"),
        every,
    )


def live_funnel(warehouse: Warehouse) -> LiveTable:
    """Return the hourly funnel table. `view_cnt` covers all pages and is used to detect hours with no views left."""
    count_fields = ", ".join(f"{name} bigint" for name in ("view_cnt", *FUNNEL_COLUMNS))
    table = warehouse.table(
        "live/hourly_funnel", f"dt_hour timestamp_ntz, {count_fields}"
    )
    return LiveTable(table, _SUM_FUNNEL, batches_per_fold=1)


def start_hourly_funnel(
    warehouse: Warehouse, streams: FeedReader, every: str | None = None
) -> StreamingQuery:
    """Start the query that maintains `live_funnel`."""
    counted_views = live_views(warehouse, "hourly_funnel_views")
    funnel = live_funnel(warehouse)

    def write_batch(updates_df: DataFrame, tag: str) -> None:
        counts = [
            (col("view_cnt") * condition.cast("int")).alias(name)
            for name, condition in funnel_conditions().items()
        ]
        funnel.apply(
            _SUM_FUNNEL(
                _build_view_deltas(updates_df, counted_views).select(
                    "dt_hour", "view_cnt", *counts
                )
            ),
            tag,
        )
        counted_views.apply(updates_df.drop("is_new"), tag)

    return start_stateful_foreach_batch(
        view_updates(streams), write_batch, warehouse.checkpoint("hourly_funnel"), every
    )


def live_purchases(warehouse: Warehouse) -> LiveTable:
    """Return the table that counts purchases and purchasing clicks per product page."""
    table = warehouse.table(
        "live/product_purchases",
        "page_url_path string, purchase_cnt bigint, click_cnt bigint",
    )
    return LiveTable(table, _SUM_PURCHASES, batches_per_fold=1)


def start_product_purchases(
    warehouse: Warehouse, streams: FeedReader, every: str | None = None
) -> StreamingQuery:
    """Start the query that maintains `live_purchases` by diffing affected clicks' counts before and after a batch."""
    counted_views = live_views(warehouse, "product_purchases_views")
    purchases = live_purchases(warehouse)
    view_counts_schema = (
        "click_id string, page_url_path string, confirms boolean, view_cnt bigint"
    )
    view_counts = KeyedTable(
        warehouse,
        "live/product_purchases_tallies",
        view_counts_schema,
        "click_id",
        _SUM_TALLIES,
    )

    def write_batch(updates_df: DataFrame, tag: str) -> None:
        with Scratch(warehouse.spark) as scratch:
            deltas_df = scratch.stage(
                count_page_views(_build_view_deltas(updates_df, counted_views)).where(
                    col("view_cnt") != 0
                )
            )
            before_df = scratch.stage(view_counts.matching(deltas_df))
            after_df = _SUM_TALLIES(before_df.unionByName(deltas_df))
            purchases.apply(
                _SUM_PURCHASES(
                    _build_purchase_deltas(after_df, 1).unionByName(
                        _build_purchase_deltas(before_df, -1)
                    )
                ),
                tag,
            )
            view_counts.apply(deltas_df, tag)
        counted_views.apply(updates_df.drop("is_new"), tag)

    return start_stateful_foreach_batch(
        view_updates(streams),
        write_batch,
        warehouse.checkpoint("product_purchases"),
        every,
    )


def _build_view_deltas(updates_df: DataFrame, counted_views: KeyedTable) -> DataFrame:
    """Return the updated views with a `view_cnt` of 1, and retractions of their previous versions with -1."""
    retractions_df = counted_views.matching(
        updates_df.where(~col("is_new"))
    ).withColumn("view_cnt", lit(-1))
    return (
        updates_df.drop("is_new")
        .withColumn("view_cnt", lit(1))
        .unionByName(retractions_df)
    )


def _build_purchase_deltas(view_counts_df: DataFrame, sign: int) -> DataFrame:
    return attribute_purchases(
        view_counts_df, count_confirmations(view_counts_df)
    ).select(
        "page_url_path",
        (sign * col("purchase_cnt")).alias("purchase_cnt"),
        lit(sign).alias("click_cnt"),
    )
