"""Data extracts for the dashboard's eleven charts, built only from the published marts."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.functions.pages import FUNNEL_COLUMNS
from clickmart.operators.relational import union_all
from clickmart.plans.marts import PLATFORM


class Chart(NamedTuple):
    """A chart's source mart, metrics, and category, series and filter columns."""

    mart: str
    metrics: tuple[str, ...]
    category: str | None = None
    series: str | None = None
    filters: tuple[str, ...] = ()


CHARTS = {
    "events_by_hour": Chart("hourly_funnel", FUNNEL_COLUMNS, filters=("dt_hour",)),
    "products_by_hour": Chart(
        "hourly_product_purchases", ("purchase_cnt",), "product", filters=("dt_hour",)
    ),
    "top_pages": Chart("top_purchase_pages", ("user_buy_cnt",), "page_url_path"),
    "purchases_by_source": Chart(
        "purchases_by_campaign", ("user_buy_cnt",), "utm_source", "utm_campaign"
    ),
    "users_by_source": Chart(
        "user_share_by_source", ("user_cnt", "share"), "utm_source"
    ),
    "events_by_platform": Chart(
        "hourly_funnel_by_platform", FUNNEL_COLUMNS, filters=("dt_hour", *PLATFORM)
    ),
    "products_by_platform": Chart(
        "hourly_product_purchases_by_platform",
        ("purchase_cnt",),
        "product",
        filters=("dt_hour", *PLATFORM),
    ),
    "top_pages_by_platform": Chart(
        "top_purchase_pages_by_platform",
        ("user_buy_cnt",),
        "page_url_path",
        filters=PLATFORM,
    ),
    "purchases_by_region": Chart("buyer_profile", ("user_buy_cnt",), "geo_region_name"),
    "purchases_by_device": Chart(
        "buyer_profile", ("user_buy_cnt",), "device_type", "page_url_path"
    ),
    "purchases_by_system": Chart("buyer_profile", ("user_buy_cnt",), "os_name", "os"),
}

_LABEL_TYPES = {"dt_hour": "timestamp_ntz"} | dict.fromkeys(
    [*PLATFORM, "category", "series"], "string"
)


def chart_extracts(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per chart data point: `report`, its labels, `metric` and `value`. Unused labels are null."""
    points = union_all(
        _build_chart_points(name, chart, marts[chart.mart])
        for name, chart in CHARTS.items()
    )
    return points.groupBy("report", *_LABEL_TYPES, "metric").agg(
        F.sum("value").alias("value")
    )


def _build_chart_points(name: str, chart: Chart, mart: DataFrame) -> DataFrame:
    source_cols = {"category": chart.category, "series": chart.series} | {
        column: column for column in chart.filters
    }
    labels = [
        f"CAST({source_cols.get(label) or 'NULL'} AS {dtype}) AS {label}"
        for label, dtype in _LABEL_TYPES.items()
    ]
    metrics = [f"CAST({metric} AS double) AS {metric}" for metric in chart.metrics]
    wide_df = mart.selectExpr(f"'{name}' AS report", *labels, *metrics)
    return wide_df.unpivot(
        ["report", *_LABEL_TYPES], list(chart.metrics), "metric", "value"
    )
