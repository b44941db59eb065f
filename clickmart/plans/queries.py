"""Entry points that run reports against a data directory. See `clickmart.sources.inputs` for the input tables.

Queries that persist their results write to `warehouse_dir`, or to a new warehouse if none is given.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from clickmart.plans import (
    audience,
    flat,
    geography,
    marketing,
    marts,
    purchases,
    quality,
    restatements,
    sessions,
    sketches,
)
from clickmart.plans.clickstream import Clickstream
from clickmart.sources.inputs import read_input, require_superseded_rows
from clickmart.sources.warehouse import Warehouse


def _publish(
    mart: str, spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> DataFrame:
    return marts.MARTS[mart].publish(
        Clickstream.from_folder(spark, data_dir), Warehouse(spark, warehouse_dir)
    )


def hourly_funnel(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish hourly view counts for product, home, cart, payment and confirmation pages."""
    return _publish("hourly_funnel", spark, data_dir, warehouse_dir)


def hourly_product_purchases(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish purchase counts per hour and product."""
    return _publish("hourly_product_purchases", spark, data_dir, warehouse_dir)


def top_purchase_pages(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the ten product pages with the most purchases."""
    return _publish("top_purchase_pages", spark, data_dir, warehouse_dir)


def purchases_by_campaign(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish purchase counts per source and campaign, and return them in descending order."""
    return _publish("purchases_by_campaign", spark, data_dir, warehouse_dir).orderBy(
        desc("user_buy_cnt")
    )


def user_share_by_source(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish each source's distinct user count and share of all users."""
    return _publish("user_share_by_source", spark, data_dir, warehouse_dir)


def hourly_funnel_by_platform(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the hourly funnel per browser and device type."""
    return _publish("hourly_funnel_by_platform", spark, data_dir, warehouse_dir)


def hourly_product_purchases_by_platform(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish purchase counts per hour, product, browser and device type."""
    return _publish(
        "hourly_product_purchases_by_platform", spark, data_dir, warehouse_dir
    )


def top_purchase_pages_by_platform(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish purchase counts per browser and device type for the overall top ten pages."""
    return _publish("top_purchase_pages_by_platform", spark, data_dir, warehouse_dir)


def buyer_profile(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish purchase counts per region, device type, operating system and product page."""
    return _publish("buyer_profile", spark, data_dir, warehouse_dir)


def page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events present in both the browser and location feeds, with their timestamp, click and page."""
    views = Clickstream.from_folder(spark, data_dir).views
    return views.select(
        "event_id",
        "click_id",
        "event_timestamp",
        "dt_hour",
        "browser_name",
        "page_url_path",
    )


def wide_event_table(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store denormalized page views with all browser, page, device and geo columns for ad hoc analysis."""
    wide_events = flat.wide_events(Clickstream.from_folder(spark, data_dir))
    return Warehouse(spark, warehouse_dir).store("derived/wide_events", wide_events)


def hourly_funnel_by_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly funnel per page."""
    return marts.hourly_funnel(
        Clickstream.from_folder(spark, data_dir), "page_url_path"
    )


def confirmed_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return converted clicks with their confirmation counts."""
    return purchases.confirmed_clicks(Clickstream.from_folder(spark, data_dir))


def attributed_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product views that count as purchases, with their weights."""
    return purchases.attributed_purchases(Clickstream.from_folder(spark, data_dir))


def unique_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first purchase of each product."""
    return purchases.unique_purchases(Clickstream.from_folder(spark, data_dir))


def lead_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of confirmations to product views per hour, browser and device type."""
    return purchases.lead_ratio(Clickstream.from_folder(spark, data_dir))


def buyer_share_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of all buyers in each source, browser, device type and region."""
    return purchases.buyer_share_by_segment(Clickstream.from_folder(spark, data_dir))


def purchase_segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases and buyers over a cube of source, browser and mobile flag."""
    return purchases.purchase_segment_cube(Clickstream.from_folder(spark, data_dir))


def top_pages_within_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten pages by purchase count within each browser and device type."""
    return purchases.top_pages_within_platform(Clickstream.from_folder(spark, data_dir))


def purchase_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each product page's purchase counts across marts."""
    return purchases.purchase_reconciliation(Clickstream.from_folder(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs bought together in multiple clicks."""
    return purchases.products_bought_together(Clickstream.from_folder(spark, data_dir))


def click_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per click with its start and end times, landing and exit pages, and activity counts."""
    return sessions.click_summary(Clickstream.from_folder(spark, data_dir))


def ordered_click_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per day that reach each checkout funnel step in order."""
    return sessions.ordered_click_funnel(Clickstream.from_folder(spark, data_dir))


def last_product_before_confirmation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last product page viewed before each confirmation."""
    return sessions.last_product_before_confirmation(
        Clickstream.from_folder(spark, data_dir)
    )


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return abandoned carts, with a recovery time if the user purchased within a week."""
    return sessions.abandoned_carts(Clickstream.from_folder(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page-to-page transition counts and shares, including exits."""
    return sessions.page_transitions(Clickstream.from_folder(spark, data_dir))


def automated_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely bot clicks by their page view rate."""
    return sessions.automated_clicks(Clickstream.from_folder(spark, data_dir))


def campaign_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks, bounces and conversions per landing campaign."""
    return marketing.campaign_conversion(Clickstream.from_folder(spark, data_dir))


def multi_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute conversions to sources using first-touch, last-touch and linear models."""
    return marketing.multi_touch_attribution(Clickstream.from_folder(spark, data_dir))


def referrer_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views, clicks and converted clicks per referrer host."""
    return marketing.referrer_hosts(Clickstream.from_folder(spark, data_dir))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count returning users and buyers for each weekly cohort of new users."""
    return audience.weekly_retention(Clickstream.from_folder(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users over trailing 1-, 7- and 28-day windows for each day."""
    return audience.rolling_active_users(Clickstream.from_folder(spark, data_dir))


def hourly_traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours with unusually high or low click counts for the time of day."""
    return audience.hourly_traffic_anomalies(Clickstream.from_folder(spark, data_dir))


def purchases_by_local_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases per weekday and hour in the visitor's time zone."""
    return geography.purchases_by_local_hour(Clickstream.from_folder(spark, data_dir))


def conversion_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks and converted clicks per one-degree grid cell."""
    return geography.conversion_map_grid(Clickstream.from_folder(spark, data_dir))


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, empty strings, cardinality, skew and maximum length for each source column."""
    return quality.source_column_profile(Clickstream.from_folder(spark, data_dir))


def row_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 64-bit hash of every delivered row."""
    require_superseded_rows(spark, data_dir)
    return quality.row_fingerprints(Clickstream.from_folder(spark, data_dir))


def load_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, changed, unchanged and absent keys per feed and load."""
    require_superseded_rows(spark, data_dir)
    return quality.load_change_report(Clickstream.from_folder(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completeness of each event date after each load."""
    require_superseded_rows(spark, data_dir)
    load_runs = read_input(spark, data_dir, "load_runs")
    return quality.late_arrival_report(
        Clickstream.from_folder(spark, data_dir), load_runs
    )


def join_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the daily events that marts drop because one of the four feeds has no matching row."""
    return quality.join_loss_audit(Clickstream.from_folder(spark, data_dir))


def purchase_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly purchase counts changed by the latest load."""
    require_superseded_rows(spark, data_dir, of_last_load=True)
    return restatements.purchase_restatements(Clickstream.from_folder(spark, data_dir))


def approx_user_share_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each source's distinct user count and share of all users."""
    return sketches.approx_user_share_by_source(
        Clickstream.from_folder(spark, data_dir)
    )


def approx_reach_rollup(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store daily user sketches per source and use them to estimate daily, weekly and monthly reach."""
    daily_sketches = sketches.daily_reach(Clickstream.from_folder(spark, data_dir))
    return sketches.reach_rollup(
        Warehouse(spark, warehouse_dir).store("derived/daily_reach", daily_sketches)
    )


def approx_source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the user overlap between each pair of sources."""
    return sketches.approx_source_overlap(Clickstream.from_folder(spark, data_dir))


def approx_frequent_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most visited full URLs with estimated counts."""
    return sketches.approx_frequent_urls(Clickstream.from_folder(spark, data_dir))


def approx_time_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the time from landing to confirmation per device type."""
    return sketches.approx_time_to_purchase(Clickstream.from_folder(spark, data_dir))
