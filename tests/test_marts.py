"""Tests for the nine marts and the purchase rules, using datasets small enough to verify by hand."""

import pytest
from pyspark.sql.functions import col

from clickmart.feeds import LOCATION
from clickmart.jobs.refresh import read_published_marts, refresh_marts
from clickmart.plans import marts, purchases
from clickmart.plans.clickstream import Clickstream
from clickmart.plans.dashboard import CHARTS, chart_extracts
from clickmart.sources.warehouse import Warehouse
from tests.compare import assert_rows
from tests.shops import Shop, at, make_golden_shop, uid

GOLDEN_MARTS = {
    "hourly_funnel": [
        (at("06 10:00"), 2, 1, 0, 0, 0),
        (at("06 11:00"), 1, 0, 1, 1, 3),
        (at("06 12:00"), 3, 0, 0, 0, 1),
        (at("06 13:00"), 0, 0, 0, 0, 0),
        (at("07 09:00"), 1, 0, 0, 0, 1),
    ],
    "hourly_product_purchases": [
        (at("06 10:00"), "a", 1),
        (at("06 10:00"), "b", 1),
        (at("06 11:00"), "a", 2),
        (at("06 12:00"), "/products", 2),
        (at("06 12:00"), "b", 1),
        (at("07 09:00"), "a", 1),
    ],
    "top_purchase_pages": [("/product_a", 4), ("/products", 2), ("/product_b", 1)],
    "purchases_by_campaign": [("mail", "promo", 4), ("search", "spring", 3)],
    "user_share_by_source": [
        ("ads", 1, 3, 0.333),
        ("mail", 2, 3, 0.667),
        ("search", 1, 3, 0.333),
    ],
    "hourly_funnel_by_platform": [
        (at("06 10:00"), "Chrome", "Mobile", 2, 1, 0, 0, 0),
        (at("06 11:00"), "Chrome", "Mobile", 0, 0, 1, 1, 1),
        (at("06 11:00"), "Firefox", "Computer", 1, 0, 0, 0, 2),
        (at("06 12:00"), "Firefox", "Computer", 1, 0, 0, 0, 0),
        (at("06 12:00"), "Safari", "Mobile", 1, 0, 0, 0, 0),
        (at("06 13:00"), "Safari", "Mobile", 0, 0, 0, 0, 0),
        (at("07 09:00"), "Chrome", "Mobile", 1, 0, 0, 0, 1),
    ],
    "hourly_product_purchases_by_platform": [
        (at("06 10:00"), "a", "Chrome", "Mobile", 1),
        (at("06 10:00"), "b", "Chrome", "Mobile", 1),
        (at("06 11:00"), "a", "Firefox", "Computer", 2),
        (at("06 12:00"), "/products", "Firefox", "Computer", 2),
        (at("07 09:00"), "a", "Chrome", "Mobile", 1),
    ],
    "top_purchase_pages_by_platform": [
        ("/product_a", "Chrome", "Mobile", 2),
        ("/product_a", "Firefox", "Computer", 2),
        ("/product_b", "Chrome", "Mobile", 1),
        ("/products", "Firefox", "Computer", 2),
    ],
    "buyer_profile": [
        ("North", "Mobile", "Android", "Android 14", "/product_a", 1),
        ("North", "Mobile", "Android", "Android 14", "/product_b", 1),
        ("South", "Computer", "Linux", "Debian 12", "/product_a", 2),
        ("South", "Computer", "Linux", "Debian 12", "/products", 2),
    ],
}


@pytest.fixture(scope="module")
def golden_marts(spark, golden_dir):
    warehouse = Warehouse(spark)
    refresh_marts(warehouse, Clickstream.from_folder(spark, golden_dir))
    return read_published_marts(warehouse)


@pytest.mark.parametrize("name", marts.MARTS)
def test_standalone_build_and_full_refresh_match_golden_rows(
    spark, golden_dir, golden_marts, name
):
    assert_rows(
        marts.MARTS[name].build(Clickstream.from_folder(spark, golden_dir)),
        GOLDEN_MARTS[name],
    )
    assert_rows(golden_marts[name], GOLDEN_MARTS[name])


def test_correction_retracts_confirmation(opened):
    shop = make_golden_shop()
    shop.add(LOCATION, load=2, event_id=uid(9), page_url_path="/cart")
    assert_rows(
        marts.top_purchase_pages(opened(shop)),
        [("/product_a", 3), ("/product_b", 1), ("/products", 1)],
    )


def test_late_confirmation_updates_earlier_hour(opened):
    shop = make_golden_shop()
    shop.view(19, 4, at("31 08:00"), "/confirmation", load=2)
    assert (at("06 12:00"), "b", 2) in marts.hourly_product_purchases(
        opened(shop)
    ).collect()


def test_top_ten_breaks_ties_by_ascending_path(opened):
    paths = [f"/product_{number:02d}" for number in range(1, 13)]
    shop = Shop()
    shop.visit(1, "u", at("06 10:00"), *reversed(paths), "/confirmation")
    for build_mart in (marts.top_purchase_pages, marts.top_purchase_pages_by_platform):
        assert (
            sorted(row.page_url_path for row in build_mart(opened(shop)).collect())
            == paths[:10]
        )


def test_paths_with_same_product_name_are_not_merged(opened):
    shop = Shop()
    shop.visit(
        1, "u", at("06 10:00"), "/product_ab", "/product_a/product_b", "/confirmation"
    )
    assert_rows(
        marts.hourly_product_purchases(opened(shop)), [(at("06 10:00"), "ab", 1)] * 2
    )


def test_unique_purchases_deduplicates_by_user_and_product(opened):
    actual_df = purchases.unique_purchases(opened(make_golden_shop())).select(
        "user_custom_id", "page_url_path", "event_id"
    )
    expected = [
        ("u1", "/product_a", 2),
        ("u1", "/product_b", 3),
        ("u2", "/product_a", 7),
        ("u2", "/products", 10),
    ]
    assert_rows(actual_df, [(user, path, uid(event)) for user, path, event in expected])


def test_dashboard_extract_totals_match_marts(golden_marts):
    extracts_df = chart_extracts(golden_marts)
    totals = dict(
        extracts_df.where(col("metric") != "share")
        .groupBy("report")
        .sum("value")
        .collect()
    )
    assert len(totals) == 11
    for name, chart in CHARTS.items():
        measures_df = golden_marts[chart.mart].select(*marts.MARTS[chart.mart].measures)
        assert totals[name] == sum(map(sum, measures_df.collect()))
    regions_df = extracts_df.where(col("report") == "purchases_by_region").select(
        "category", "value"
    )
    assert_rows(regions_df, [("North", 2.0), ("South", 4.0)])
