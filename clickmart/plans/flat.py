"""Page views denormalized with click-level attributes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, when

from clickmart.feeds import BROWSER, DEVICE, GEO, LOCATION, Feed
from clickmart.functions.numbers import sum_columns
from clickmart.functions.pages import (
    FUNNEL_COLUMNS,
    funnel_counts,
    is_confirmation,
    is_product,
)
from clickmart.operators.joins import salted_lookup_join
from clickmart.plans.clickstream import Clickstream
from clickmart.session import unsorted_writes
from clickmart.sources.folders import Scratch

# The columns that at least one mart uses.
_MART_VIEW_COLUMNS = (
    "dt_hour",
    "browser_name",
    "page_url_path",
    "utm_source",
    "utm_campaign",
)
_MART_CLICK_COLUMNS = {
    DEVICE: ("device_type", "os_name", "os", "user_custom_id"),
    GEO: ("geo_region_name",),
}

# Every mart can be rolled up from one of these three grains.
_GRAINS = {
    "traffic": ("dt_hour", "browser_name", "device_type"),
    "visitor": ("utm_source", "user_custom_id", "device_type"),
    "purchase": (
        *_MART_VIEW_COLUMNS,
        "device_type",
        "os_name",
        "os",
        "geo_region_name",
    ),
}


def wide_events(clickstream: Clickstream) -> DataFrame:
    """Return one row per view with all 28 business columns. Device and geo columns are null when unmatched.

    The two click feeds are joined to each other first, so the wide rows are shuffled by `click_id` only once.
    """
    clicks = clickstream.current(DEVICE).join(
        clickstream.current(GEO), "click_id", "full"
    )
    wide_df = salted_lookup_join(
        clickstream.views,
        clicks,
        "click_id",
        ["event_id"],
        "left",
        census=clickstream.history(BROWSER),
    )
    return wide_df.select(
        *BROWSER.columns, *LOCATION.attributes, *DEVICE.attributes, *GEO.attributes
    )


class FlatClickstream(Clickstream):
    """A clickstream for computing all marts in one run.

    Deduplication and joins run once. The joined views are aggregated to the `_GRAINS` in a single pass and staged
    in `scratch`. Each mart is then a single aggregation over one grain, and reads only that partition.
    """

    def __init__(self, clickstream: Clickstream, scratch: Scratch):
        super().__init__(clickstream.delivered)
        views = clickstream.views.select(
            "click_id", F.hash("event_id").alias("salt"), *_MART_VIEW_COLUMNS
        )
        with unsorted_writes(scratch.spark):
            views = scratch.stage_partitioned(
                views.withColumn("confirms", is_confirmation()), "confirms"
            )
        clicks = (
            views.where("confirms")
            .groupBy("click_id")
            .agg(count("*").alias("confirm_cnt"))
        )
        for feed, columns in _MART_CLICK_COLUMNS.items():
            clicks = clicks.join(
                clickstream.current(feed).select("click_id", *columns),
                "click_id",
                "full",
            )
        grain_keys = {grain: struct(*columns) for grain, columns in _GRAINS.items()}
        grain_keys["purchase"] = when(
            is_product() & (col("confirm_cnt") > 0), grain_keys["purchase"]
        )
        totals = (
            salted_lookup_join(views, clicks, "click_id", ["salt"], "left")
            .withColumns(grain_keys)
            .groupingSets([[grain] for grain in _GRAINS], *_GRAINS)
            .agg(
                count("*").alias("view_cnt"),
                F.sum("confirm_cnt").alias("purchase_cnt"),
                *funnel_counts(),
            )
            .withColumn(
                "grain",
                coalesce(*[when(col(grain).isNotNull(), grain) for grain in _GRAINS]),
            )
        )
        with unsorted_writes(scratch.spark):
            self._totals = scratch.stage_partitioned(totals, "grain")

    def funnel(self, *group_cols: str) -> DataFrame:
        return (
            self._totals_by("traffic")
            .groupBy(*group_cols)
            .agg(*sum_columns(*FUNNEL_COLUMNS))
        )

    def device_activity(self, *group_cols: str) -> DataFrame:
        return self._totals_by(
            "traffic" if "dt_hour" in group_cols else "visitor", [DEVICE]
        )

    def purchases(
        self, *group_cols: str, joined: Sequence[Feed] = (), how: str = "inner"
    ) -> DataFrame:
        return self._totals_by("purchase", joined if how == "inner" else [])

    def _totals_by(self, grain: str, feeds: Sequence[Feed] = ()) -> DataFrame:
        """Return totals at `grain` for clicks present in all `feeds`. Defaults are filled, so null means no match."""
        grain_df = self._totals.where(col("grain") == grain)
        totals = grain_df.select(
            f"{grain}.*", "view_cnt", "purchase_cnt", *FUNNEL_COLUMNS
        )
        return totals.dropna(subset=[_MART_CLICK_COLUMNS[feed][0] for feed in feeds])
