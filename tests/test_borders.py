"""Tests for reports at time window boundaries and on timestamp ties, with hand-computed expected rows."""

from datetime import date, timedelta

from clickmart.plans import marketing, sessions
from tests.compare import assert_rows
from tests.shops import Shop, at, uid

START = at("06 10:00")
TICK = timedelta(microseconds=1)


def test_cart_recovery_window_includes_seven_day_boundary(opened):
    shop = Shop()
    week = timedelta(days=7)
    cart_at = at("06 10:01")
    for click, (user, delay) in enumerate(
        {"at once": timedelta(), "in time": week, "too late": week + TICK}.items()
    ):
        shop.visit(click, user, START, "/product_before", "/cart", "/product_after")
        shop.visit(10 + click, user, cart_at + delay, "/confirmation")
    assert_rows(
        sessions.abandoned_carts(opened(shop)),
        [
            (uid(0), "at once", cart_at, ["/product_before"], None),
            (uid(1), "in time", cart_at, ["/product_before"], at("13 10:01")),
            (uid(2), "too late", cart_at, ["/product_before"], None),
        ],
    )


def test_attribution_lookback_includes_thirty_day_boundary(opened):
    shop, lookback = Shop(), timedelta(days=30)
    shop.visit(1, "u", START - lookback - TICK, "/home", source="too early")
    shop.visit(2, "u", START - lookback, "/home", source="in time")
    shop.visit(4, "u", START, "/home", source="tied but later")
    shop.visit(3, "u", START, "/confirmation", source="last")
    assert_rows(
        marketing.multi_touch_attribution(opened(shop)),
        [("in time", 1, 0, 0.5), ("last", 0, 1, 0.5)],
    )


def test_burst_window_excludes_sixty_second_boundary(opened):
    shop, minute = Shop(), timedelta(seconds=60)
    for click, last_view_at in ((1, START + minute), (2, START + minute - TICK)):
        for event in range(19):
            shop.view(100 * click + event, click, START, "/product_a")
        shop.view(100 * click + 19, click, last_view_at, "/confirmation")
    assert_rows(sessions.automated_clicks(opened(shop)), [(uid(2), 20, 20, 19)])


def test_funnel_breaks_timestamp_ties_by_event_id(opened):
    shop = Shop()
    for click, events in (
        (1, (1, 2, 3, 4)),
        (2, (11, 13, 12, 14)),
        (3, (24, 23, 22, 21)),
    ):
        for event, path in zip(
            events, ("/product_a", "/cart", "/payment", "/confirmation")
        ):
            shop.view(event, click, START, path)
    assert_rows(
        sessions.ordered_click_funnel(opened(shop)), [(date(2025, 1, 6), 3, 3, 2, 1, 1)]
    )


def test_tied_product_view_counts_only_with_lower_event_id(opened):
    shop = Shop()
    shop.view(1, 1, START - timedelta(seconds=2) + TICK, "/product_earlier")
    for event, path in (
        (2, "/confirmation"),
        (3, "/product_tied"),
        (4, "/confirmation"),
    ):
        shop.view(event, 1, START, path)
    assert_rows(
        sessions.last_product_before_confirmation(opened(shop)),
        [
            (uid(2), uid(1), START, uid(1), "/product_earlier", 1),
            (uid(4), uid(1), START, uid(3), "/product_tied", 0),
        ],
    )
