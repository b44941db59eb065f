"""The clickstream data model used by reports: current records, page views, clicks and purchases.

* A key's **current row** is the one that arrived last. Defaults are treated like any other value.
* A **view** is an event that has both a browser row and a location row.
* A **purchase** is a pair of a product view and a confirmation in the same click, regardless of event order. It
  takes its attributes from the product view. Three product views and two confirmations count as six purchases.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, struct, to_date, when

from clickmart.feeds import ARRIVAL_COLUMNS, BROWSER, DEVICE, LOCATION, Feed
from clickmart.functions.pages import funnel_counts, is_confirmation, is_product
from clickmart.functions.times import hour_start, has_timestamp
from clickmart.operators.joins import lookup_join, salted_lookup_join
from clickmart.operators.relational import latest_by_key, union_all
from clickmart.session import materialize
from clickmart.sources.inputs import FeedReader, batch_feed_reader

VIEW_ORDER = ("event_timestamp", "event_id")


def view_position(*columns: str) -> Column:
    """Build a struct of the view's sort key and `columns`. Its `min` per click is the first view, `max` the last."""
    return struct(*VIEW_ORDER, *columns)


class Clickstream:
    """The four feeds and the transformations shared by reports. Feeds are read lazily."""

    def __init__(self, feed_reader: FeedReader):
        self.delivered = feed_reader

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "Clickstream":
        return cls(batch_feed_reader(spark, data_dir))

    def where(self, condition: Column) -> "Clickstream":
        """Return a clickstream with the raw rows filtered by a condition on `load_id` or `row_seq`."""
        return Clickstream(lambda feed: self.delivered(feed).where(condition))

    def load_ids(self, *feeds: Feed) -> list[int]:
        """Return the sorted, distinct load IDs present in any of `feeds`."""
        load_ids = union_all(
            self.delivered(feed).select("load_id") for feed in feeds
        ).distinct()
        return sorted(row.load_id for row in load_ids.collect())

    def history(self, feed: Feed) -> DataFrame:
        """Return all ingested rows of the feed, with defaults filled."""
        return feed.normalize(self.delivered(feed))

    def latest(self, feed: Feed) -> DataFrame:
        """Return each key's current row, including its arrival metadata."""
        return latest_by_key(self.history(feed), [feed.key], ARRIVAL_COLUMNS)

    def current(self, feed: Feed) -> DataFrame:
        """Return the business columns of each key's current row."""
        return self.latest(feed).selectExpr(*feed.columns)

    @cached_property
    def events(self) -> DataFrame:
        """Current browser rows, with `dt_hour` and `event_date` derived from the event timestamp."""
        return self.current(BROWSER).withColumns(
            {"dt_hour": hour_start(), "event_date": to_date("event_timestamp")}
        )

    @cached_property
    def views(self) -> DataFrame:
        """One row per view: `events` joined to the current location rows."""
        return self.events.join(self.current(LOCATION), "event_id")

    @cached_property
    def timed_views(self) -> DataFrame:
        """Views with a known timestamp. Only these can be ordered."""
        return self.views.where(has_timestamp())

    @cached_property
    def users(self) -> DataFrame:
        """The `user_custom_id` of each click with an identified user."""
        return (
            self.current(DEVICE)
            .where(col("user_custom_id") != "")
            .select("click_id", "user_custom_id")
        )

    def clicks(self, *landing_cols: str) -> DataFrame:
        """Aggregate timestamped views to one row per click.

        `started_at`, `first_event_id` and `landing_cols` come from the first view. `view_cnt` is the number of
        views, `confirmed_at` is the time of the first confirmation, and `converted` is true if there is one.
        """
        return (
            self.timed_views.groupBy("click_id")
            .agg(
                F.min(view_position(*landing_cols)).alias("first"),
                count("*").alias("view_cnt"),
                F.min(when(is_confirmation(), col("event_timestamp"))).alias(
                    "confirmed_at"
                ),
            )
            .select("click_id", "first.*", "view_cnt", "confirmed_at")
            .withColumnsRenamed(
                {"event_timestamp": "started_at", "event_id": "first_event_id"}
            )
            .withColumn("converted", col("confirmed_at").isNotNull())
        )

    def funnel(self, *group_cols: str) -> DataFrame:
        """Count views of each page type, grouped by the view columns `group_cols`."""
        return self.views.groupBy(*group_cols).agg(*funnel_counts())

    def device_activity(self, *group_cols: str) -> DataFrame:
        """Join `aggregate_click_activity` to the device columns, dropping clicks without a device row."""
        return lookup_join(
            aggregate_click_activity(self.views, *group_cols),
            self.current(DEVICE),
            "click_id",
        )

    def purchases(
        self, *group_cols: str, joined: Sequence[Feed] = (), how: str = "inner"
    ) -> DataFrame:
        """Return `purchase_cnt` and `view_cnt` per converted click, product page and the view columns `group_cols`.

        `joined` adds the click's device or geo columns. Clicks without a matching row are dropped, unless `how`
        is "left".
        """
        page_counts = count_page_views(
            self.views.withColumn("view_cnt", lit(1)), *group_cols
        )
        return attribute_purchases(
            page_counts, self._described(count_confirmations(page_counts), joined, how)
        )

    def purchased_views(self, *columns: str, joined: Sequence[Feed] = ()) -> DataFrame:
        """Like `purchases`, but return one row per product view, with its `event_id`, timestamp and `columns`."""
        relevant_views = self.views.where(is_product() | is_confirmation())
        views = materialize(
            relevant_views.select("click_id", *VIEW_ORDER, "page_url_path", *columns)
        )
        confirmation_counts = (
            views.where(is_confirmation())
            .groupBy("click_id")
            .agg(count("*").alias("purchase_cnt"))
        )
        return salted_lookup_join(
            views.where(is_product()),
            self._described(confirmation_counts, joined),
            "click_id",
            ["event_id"],
        )

    def _described(
        self, clicks: DataFrame, feeds: Sequence[Feed], how: str = "inner"
    ) -> DataFrame:
        """Join click-level feeds while there is still one row per click, so bot traffic cannot skew the join."""
        for feed in feeds:
            clicks = clicks.join(self.current(feed), "click_id", how)
        return clicks


def aggregate_click_activity(views: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute `view_cnt` and funnel counts per click and `group_cols`, reducing bot skew before any join."""
    return views.groupBy("click_id", *group_cols).agg(
        count("*").alias("view_cnt"), *funnel_counts()
    )


def count_page_views(views: DataFrame, *group_cols: str) -> DataFrame:
    """Sum `view_cnt` for product and confirmation pages, per click, page and `group_cols`.

    `confirms` is deliberately an aggregate. Filters on it are not pushed below the shuffle, so both sides of the
    purchase join reuse that shuffle and the feeds are read once.
    """
    return (
        views.where(is_product() | is_confirmation())
        .groupBy("click_id", "page_url_path", *group_cols)
        .agg(
            F.sum("view_cnt").alias("view_cnt"),
            bool_or(is_confirmation()).alias("confirms"),
        )
    )


def count_confirmations(page_counts: DataFrame) -> DataFrame:
    """Return `confirm_cnt` for each converted click."""
    return (
        page_counts.where("confirms")
        .groupBy("click_id")
        .agg(F.sum("view_cnt").alias("confirm_cnt"))
    )


def attribute_purchases(
    page_counts: DataFrame, converted_clicks: DataFrame
) -> DataFrame:
    """Count purchases by multiplying product views by their click's confirmations, without generating the pairs."""
    attributed = lookup_join(
        page_counts.where(~col("confirms")), converted_clicks, "click_id"
    )
    return attributed.withColumn(
        "purchase_cnt", col("view_cnt") * col("confirm_cnt")
    ).drop("confirms")
