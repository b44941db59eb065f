"""Test models against dense linear algebra, and against simple baselines on held-out traffic."""

from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest

from clickmart.models import (
    forecast,
    propensity,
    queries,
    recommendations,
    segments,
    walks,
)
from clickmart.sql_definitions import sql_definition
from tests.compare import assert_rows, connect, select
from tests.shops import Shop, at


@pytest.fixture(params=["messy_dir", "large_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def build_transition_matrix(data_dir: str) -> tuple[list[str], np.ndarray]:
    """Return the pages and their matrix of transition counts. The last column counts exits."""
    transitions = (
        connect(data_dir).execute(sql_definition("page_transitions")).fetchall()
    )
    pages = sorted({transition[0] for transition in transitions})
    page_index = {page: i for i, page in enumerate([*pages, None])}
    counts = np.zeros((len(pages), len(pages) + 1))
    for source, target, count, _ in transitions:
        counts[page_index[source], page_index[target]] = count
    return pages, counts


def test_page_importance_matches_power_iteration(spark, data_dir):
    pages, counts = build_transition_matrix(data_dir)
    link_counts = counts[:, :-1]
    transition_probs = np.where(
        link_counts.sum(axis=1, keepdims=True) > 0, link_counts, 1
    )
    transition_probs /= transition_probs.sum(axis=1, keepdims=True)
    ranks = np.full(len(pages), 1 / len(pages))
    for _ in range(250):
        ranks = 0.15 / len(pages) + 0.85 * ranks @ transition_probs
    expected = zip(pages, link_counts.sum(axis=0).astype(int).tolist(), ranks.tolist())
    assert_rows(queries.page_importance(spark, data_dir), expected)


def test_conversion_probability_matches_dense_solution(spark, data_dir):
    pages, counts = build_transition_matrix(data_dir)
    is_confirmation = np.array(pages) == "/confirmation"
    transition_probs = (
        counts[:, :-1] / counts.sum(axis=1, keepdims=True) * ~is_confirmation[:, None]
    )
    conversion_probs = np.linalg.solve(
        np.eye(len(pages)) - transition_probs, is_confirmation
    )
    expected = zip(
        pages, counts.sum(axis=1).astype(int).tolist(), conversion_probs.tolist()
    )
    assert_rows(queries.page_conversion_chance(spark, data_dir), expected)


def test_removal_effect_matches_removing_each_source_in_turn(spark, data_dir):
    journeys = select(
        data_dir,
        "SELECT list((utm_source, converted) ORDER BY started_at, event_id) "
        "FROM clicks JOIN known_users USING (click_id) GROUP BY user_custom_id",
    )
    touch_counts = Counter(source for (clicks,) in journeys for source, _ in clicks)
    start_state, conversion_state, null_state = range(3)
    source_index = {source: i for i, source in enumerate(touch_counts, 3)}
    counts = np.zeros((len(source_index) + 3,) * 2)
    for (clicks,) in journeys:
        state = start_state
        for source, converted in clicks:
            counts[state, source_index[source]] += 1
            counts[source_index[source], conversion_state] += converted
            state = start_state if converted else source_index[source]
        counts[state, null_state] += state != start_state

    def compute_conversion_prob(removed_state: int) -> float:
        transition_probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        transition_probs[removed_state] = 0
        return float(
            np.linalg.inv(np.eye(len(transition_probs)) - transition_probs)[
                start_state, conversion_state
            ]
        )

    expected = [
        (
            source,
            count,
            1
            - compute_conversion_prob(source_index[source])
            / compute_conversion_prob(null_state),
        )
        for source, count in touch_counts.items()
    ]
    assert_rows(queries.source_removal_effect(spark, data_dir), expected)


def test_models_handle_no_conversions(opened):
    shop = Shop()
    shop.visit(1, "u", at("06 10:00"), "/home", "/home", "/cart", source="mail")
    shop.visit(2, "v", at("07 10:00"), "/home", "/home", "/cart", source="mail")
    shop = opened(shop)
    assert sorted(walks.page_conversion_chance(shop).collect()) == [
        ("/cart", 2, 0.0),
        ("/home", 4, 0.0),
    ]
    assert walks.source_removal_effect(shop).collect() == [("mail", 2, None)]
    assert [
        row.score
        for row in propensity.purchase_propensity(shop, at("07 00:00")).collect()
    ] == [0.0, 0.0]
    assert [row.segment for row in segments.visitor_segments(shop).collect()] == [0, 0]


def test_markov_models_handle_no_page_transitions(opened):
    shop = Shop()
    shop.visit(1, "u", at("06 10:00"), "/home", source="ads")
    shop.visit(2, "v", at("06 10:00"), "/confirmation", source="mail")
    shop = opened(shop)
    assert_rows(
        walks.page_importance(shop), [("/home", 0, 0.5), ("/confirmation", 0, 0.5)]
    )
    assert_rows(walks.source_removal_effect(shop), [("ads", 1, 0.0), ("mail", 1, 1.0)])


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def scored_clicks(spark, data_dir: str) -> pd.DataFrame:
    columns = ["click_id", "converted", *propensity.FEATURES]
    from_clause = "clicks JOIN current_device USING (click_id)"
    rows = select(
        data_dir,
        f"SELECT {', '.join(columns)}, started_at < '2025-04-14' FROM {from_clause}",
    )
    scores = queries.purchase_propensity(spark, data_dir).toPandas()
    clicks = pd.DataFrame(rows, columns=[*columns, "is_train"]).merge(scores)
    assert len(clicks) == len(rows) == len(scores)
    return clicks


def test_propensity_is_calibrated_and_depends_only_on_landing_features(spark, data_dir):
    clicks = scored_clicks(spark, data_dir)
    assert clicks.score.between(0, 1).all()
    assert clicks.groupby(list(propensity.FEATURES)).score.nunique().max() == 1
    assert clicks[clicks.is_train].score.mean() == pytest.approx(
        clicks[clicks.is_train].converted.mean(), abs=0.01
    )


def test_propensity_outperforms_source_conversion_rate_baseline(spark, large_dir):
    clicks = scored_clicks(spark, large_dir)
    train = clicks[clicks.is_train]
    test = clicks[~clicks.is_train]
    baseline = test.utm_source.map(train.groupby("utm_source").converted.mean()).fillna(
        train.converted.mean()
    )
    assert roc_auc(test.converted, test.score) > roc_auc(test.converted, baseline)


def test_propensity_does_not_train_on_clicks_after_cutoff(opened):
    def compute_scores(holdout_page: str) -> list:
        shop = Shop()
        for click in range(40):
            page = "/confirmation" if click % 4 == 0 else "/home"
            shop.visit(click, "u", at("06 10:00"), page, source=f"source{click % 2}")
            shop.visit(
                100 + click,
                "u",
                at("09 10:00"),
                holdout_page,
                source=f"source{click % 3}",
            )
        return (
            propensity.purchase_propensity(opened(shop), at("08 00:00"))
            .select("click_id", "score")
            .collect()
        )

    assert_rows(compute_scores("/home"), compute_scores("/confirmation"))


def test_segments_converge_with_lower_inertia_than_view_count_quintiles(
    spark, data_dir
):
    expected = select(
        data_dir,
        "SELECT user_custom_id, count(*), count(DISTINCT click_id), count(*) FILTER (is_product), "
        "count(DISTINCT click_id) FILTER (is_confirmation) FROM views JOIN known_users USING (click_id) GROUP BY ALL",
    )
    users = (
        queries.visitor_segments(spark, data_dir)
        .orderBy("view_cnt", "user_custom_id")
        .collect()
    )
    assert_rows([user[:5] for user in users], expected)
    assert len({user[1:] for user in users}) == len({user[1:5] for user in users})

    features = np.log1p([user[1:5] for user in users])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    clusters = np.array([user.segment for user in users])
    quintiles = np.arange(len(users)) * 5 // len(users)

    def compute_squared_distances(labels: np.ndarray) -> np.ndarray:
        return np.array(
            [
                ((features - features[labels == label].mean(axis=0)) ** 2).sum(axis=1)
                for label in range(5)
            ]
        )

    assert (
        compute_squared_distances(clusters).argmin(axis=0) == clusters
    ).mean() >= 0.95
    assert (
        clusters.choose(compute_squared_distances(clusters)).sum()
        < quintiles.choose(compute_squared_distances(quintiles)).sum()
    )


def products_by_user(data_dir: str, time_filter: str) -> dict[str, set]:
    rows = select(
        data_dir,
        "SELECT user_custom_id, list(DISTINCT page_url_path) FROM views JOIN known_users USING (click_id) "
        f"WHERE is_product AND event_timestamp {time_filter} GROUP BY ALL",
    )
    return {user: set(paths) for user, paths in rows}


def test_recommends_up_to_five_unseen_products_per_user(spark, data_dir):
    seen = products_by_user(data_dir, "< '2025-04-14'")
    catalog = set().union(*seen.values())
    recs_by_user = defaultdict(list)
    for rec in (
        queries.product_recommendations(spark, data_dir).orderBy("pick_no").collect()
    ):
        recs_by_user[rec.user_custom_id].append(rec)

    assert set(recs_by_user) <= set(seen)
    for user, products in seen.items():
        unseen = catalog - products
        scores = [rec.score for rec in recs_by_user[user]]
        assert [rec.pick_no for rec in recs_by_user[user]] == list(
            range(1, min(5, len(unseen)) + 1)
        )
        assert len({rec.page_url_path for rec in recs_by_user[user]} & unseen) == len(
            scores
        )
        assert scores == sorted(scores, reverse=True)


def test_recommendations_are_independent_of_block_size(spark, small_dir, monkeypatch):
    expected = queries.product_recommendations(spark, small_dir).drop("score").collect()
    monkeypatch.setattr(recommendations, "_PLACES_PER_BLOCK", 2)
    assert_rows(
        queries.product_recommendations(spark, small_dir).drop("score"), expected
    )


def test_recommendations_outperform_popularity_baseline(spark, large_dir):
    seen = products_by_user(large_dir, "< '2025-04-14'")
    holdout = products_by_user(large_dir, ">= '2025-04-14'")
    user_counts = Counter(path for products in seen.values() for path in products)
    popular = sorted(user_counts, key=lambda path: (-user_counts[path], path))
    baseline = [
        (user, path)
        for user in seen
        for path in [path for path in popular if path not in seen[user]][:5]
    ]
    model_recs = (
        queries.product_recommendations(spark, large_dir)
        .select("user_custom_id", "page_url_path")
        .collect()
    )

    def count_users_with_hits(recs: list) -> int:
        return len({user for user, path in recs if path in holdout.get(user, ())})

    assert count_users_with_hits(model_recs) > 1.25 * count_users_with_hits(baseline)


def test_forecast_outperforms_hour_of_day_mean_baseline(spark, large_dir):
    counts = select(
        large_dir,
        f"SELECT dt_hour, click_cnt FROM ({sql_definition('hourly_traffic_anomalies')})",
    )
    hourly_clicks = pd.Series(dict(counts)).sort_index()
    train = hourly_clicks[hourly_clicks.index < "2025-04-21"]
    holdout = hourly_clicks[hourly_clicks.index >= "2025-04-21"]

    predictions = (
        queries.hourly_traffic_forecast(spark, large_dir)
        .toPandas()
        .set_index("dt_hour")
        .sort_index()
    )

    assert predictions.click_cnt.to_dict() == holdout.to_dict()
    baseline = train.groupby(train.index.hour).mean()[holdout.index.hour].to_numpy()
    assert (predictions.forecast - predictions.click_cnt).abs().mean() < (
        holdout - baseline
    ).abs().mean()


def test_forecast_ignores_hours_after_cutoff_and_imputes_unseen_weekdays(opened):
    shop = Shop()
    for click, time in enumerate(
        ["06 10:00", "06 10:30", "06 15:00", "08 10:00", "08 11:00"]
    ):
        shop.visit(click, "u", at(time), "/home")
    forecast_df = forecast.hourly_traffic_forecast(
        opened(shop), date(2025, 1, 8), hours=24
    ).where("click_cnt + forecast > 0")
    assert_rows(
        forecast_df,
        [(at("08 10:00"), 1, 2.0), (at("08 11:00"), 1, 0.0), (at("08 15:00"), 0, 1.0)],
    )


def test_forecast_without_history_is_zero(spark, empty_dir):
    predictions = sorted(queries.hourly_traffic_forecast(spark, empty_dir).collect())
    assert (
        predictions[0].dt_hour == datetime(2025, 4, 21)
        and [row[1:] for row in predictions] == [(0, 0.0)] * 168
    )


@pytest.mark.parametrize(
    "name",
    [
        "page_importance",
        "page_conversion_chance",
        "source_removal_effect",
        "purchase_propensity",
        "visitor_segments",
        "product_recommendations",
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert getattr(queries, name)(spark, empty_dir).collect() == []
