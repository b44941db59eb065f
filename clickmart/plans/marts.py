"""The nine data marts used by the dashboard.

Their totals differ by design: all but the first two count only clicks that have a device row, and the
buyer profile also requires a geo row. `user_buy_cnt` counts purchases, not users.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc

from clickmart.feeds import DEVICE, GEO
from clickmart.functions.numbers import safe_divide, round_half_even, sum_columns
from clickmart.functions.pages import FUNNEL_COLUMNS, product_name
from clickmart.operators.relational import distinct_counts
from clickmart.plans.clickstream import Clickstream
from clickmart.sources.tables import StoredTable
from clickmart.sources.warehouse import Warehouse

PLATFORM = ("browser_name", "device_type")
TOP_PAGES = 10


def count_purchases(
    purchases: DataFrame, *by: str, name: str = "user_buy_cnt"
) -> DataFrame:
    """Sum purchase counts, grouped by the `by` columns."""
    return purchases.groupBy(*by).agg(F.sum("purchase_cnt").alias(name))


def hourly_funnel(shop: Clickstream, *by: str) -> DataFrame:
    """Count views of each page type per hour, optionally grouped by additional page view columns."""
    return shop.funnel("dt_hour", *by)


def hourly_product_purchases(shop: Clickstream) -> DataFrame:
    """Count purchases per hour and product."""
    return _with_product_names(
        count_purchases(
            shop.purchases("dt_hour"), "dt_hour", "page_url_path", name="purchase_cnt"
        )
    )


def top_purchase_pages(shop: Clickstream, k: int = TOP_PAGES) -> DataFrame:
    """Return the top `k` product pages by purchase count, breaking ties by ascending path."""
    return _select_top_pages(
        count_purchases(shop.purchases(joined=[DEVICE]), "page_url_path"), k
    )


def purchases_by_campaign(shop: Clickstream) -> DataFrame:
    """Count purchases per traffic source and campaign, using the UTM tags on the product view itself."""
    utm_columns = ("utm_source", "utm_campaign")
    return count_purchases(shop.purchases(*utm_columns, joined=[DEVICE]), *utm_columns)


def user_share_by_source(shop: Clickstream) -> DataFrame:
    """Return each source's distinct user count and share of all users.

    A user can have multiple sources, so shares can sum to more than 1.
    """
    activity = shop.device_activity("utm_source")
    counts = distinct_counts(
        activity, ["utm_source"], "user_custom_id", "user_cnt", "user_total_cnt"
    )
    return counts.withColumn(
        "share", round_half_even(safe_divide("user_cnt", "user_total_cnt"), 3)
    )


def hourly_funnel_by_platform(shop: Clickstream, *by: str) -> DataFrame:
    """Return the hourly funnel per browser and device type, optionally grouped by additional page view columns."""
    activity = shop.device_activity("dt_hour", "browser_name", *by)
    return activity.groupBy("dt_hour", *PLATFORM, *by).agg(
        *sum_columns(*FUNNEL_COLUMNS)
    )


def hourly_product_purchases_by_platform(shop: Clickstream) -> DataFrame:
    """Count purchases per hour, product, browser and device type."""
    purchases = shop.purchases("dt_hour", "browser_name", joined=[DEVICE])
    return _with_product_names(
        count_purchases(
            purchases, "dt_hour", "page_url_path", *PLATFORM, name="purchase_cnt"
        )
    )


def top_purchase_pages_by_platform(shop: Clickstream, k: int = TOP_PAGES) -> DataFrame:
    """Count purchases per browser and device type for the overall top `k` pages."""
    counts = count_purchases(
        shop.purchases("browser_name", joined=[DEVICE]), "page_url_path", *PLATFORM
    )
    top_pages = _select_top_pages(
        counts.groupBy("page_url_path").agg(*sum_columns("user_buy_cnt")), k
    )
    return counts.join(
        broadcast(top_pages.select("page_url_path")), "page_url_path"
    )  # Broadcasts at most k rows


def buyer_profile(shop: Clickstream) -> DataFrame:
    """Count purchases per region, device type, operating system and product page."""
    purchases = shop.purchases(joined=[DEVICE, GEO])
    return count_purchases(
        purchases, "geo_region_name", "device_type", "os_name", "os", "page_url_path"
    )


def _select_top_pages(counts: DataFrame, k: int) -> DataFrame:
    return counts.orderBy(desc("user_buy_cnt"), "page_url_path").limit(k)


def _with_product_names(counts: DataFrame) -> DataFrame:
    """Replace paths with product names after aggregation, so paths that share a name remain separate rows."""
    return counts.withColumn("page_url_path", product_name()).withColumnRenamed(
        "page_url_path", "product"
    )


@dataclass(frozen=True)
class Mart:
    """A data mart definition: its query, schema, sort order within files and measure columns."""

    build: Callable[[Clickstream], DataFrame]
    schema: str
    sort_key: tuple[str, ...]
    measures: tuple[str, ...]

    @property
    def name(self) -> str:
        return self.build.__name__

    def table(self, warehouse: Warehouse) -> StoredTable:
        return warehouse.table(f"marts/{self.name}", self.schema)

    def prepare(self, shop: Clickstream, warehouse: Warehouse) -> Callable[[], None]:
        """Compute and stage the mart, and return a commit callback that makes it visible to readers."""
        return self.table(warehouse).prepare(
            self.build(shop).sortWithinPartitions(*self.sort_key)
        )

    def publish(self, shop: Clickstream, warehouse: Warehouse) -> DataFrame:
        """Compute the mart, overwrite its entire table and return the stored result."""
        commit = self.prepare(shop, warehouse)
        commit()
        return self.table(warehouse).read()


_PLATFORM_SCHEMA = "browser_name string, device_type string"
_FUNNEL_SCHEMA = ", ".join(f"{name} bigint" for name in FUNNEL_COLUMNS)

MARTS = {
    mart.name: mart
    for mart in (
        Mart(
            hourly_funnel,
            f"dt_hour timestamp_ntz, {_FUNNEL_SCHEMA}",
            sort_key=("dt_hour",),
            measures=FUNNEL_COLUMNS,
        ),
        Mart(
            hourly_product_purchases,
            "dt_hour timestamp_ntz, product string, purchase_cnt bigint",
            sort_key=("dt_hour",),
            measures=("purchase_cnt",),
        ),
        Mart(
            top_purchase_pages,
            "page_url_path string, user_buy_cnt bigint",
            sort_key=("page_url_path",),
            measures=("user_buy_cnt",),
        ),
        Mart(
            purchases_by_campaign,
            "utm_source string, utm_campaign string, user_buy_cnt bigint",
            sort_key=("utm_source", "utm_campaign"),
            measures=("user_buy_cnt",),
        ),
        Mart(
            user_share_by_source,
            "utm_source string, user_cnt bigint, user_total_cnt bigint, share double",
            sort_key=("utm_source",),
            measures=("user_cnt",),
        ),
        Mart(
            hourly_funnel_by_platform,
            f"dt_hour timestamp_ntz, {_PLATFORM_SCHEMA}, {_FUNNEL_SCHEMA}",
            sort_key=("dt_hour", *PLATFORM),
            measures=FUNNEL_COLUMNS,
        ),
        Mart(
            hourly_product_purchases_by_platform,
            f"dt_hour timestamp_ntz, product string, {_PLATFORM_SCHEMA}, purchase_cnt bigint",
            sort_key=("dt_hour", *PLATFORM),
            measures=("purchase_cnt",),
        ),
        Mart(
            top_purchase_pages_by_platform,
            f"page_url_path string, {_PLATFORM_SCHEMA}, user_buy_cnt bigint",
            sort_key=("page_url_path", *PLATFORM),
            measures=("user_buy_cnt",),
        ),
        Mart(
            buyer_profile,
            "geo_region_name string, device_type string, os_name string, os string, page_url_path string, "
            "user_buy_cnt bigint",
            sort_key=(
                "geo_region_name",
                "device_type",
                "os_name",
                "os",
                "page_url_path",
            ),
            measures=("user_buy_cnt",),
        ),
    )
}
