"""Behavioral user segmentation with k-means."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, count_if, expr, lit, log1p

from clickmart.functions.numbers import sum_columns
from clickmart.operators.sequences import with_prefix_sum
from clickmart.plans.clickstream import Clickstream, aggregate_click_activity
from clickmart.session import materialize

COUNT_COLUMNS = ("view_cnt", "click_cnt", "product_view_cnt", "converted_cnt")

_FEATURE_COLUMNS = tuple(f"{name}_axis" for name in COUNT_COLUMNS)
_CONVERGENCE_THRESHOLD = 0.98
_MAX_ITERATIONS = 200

Centroids = Sequence[Sequence[float]]


def compute_user_activity(clickstream: Clickstream) -> DataFrame:
    """Compute the `COUNT_COLUMNS` metrics for each known user."""
    return (
        aggregate_click_activity(clickstream.views)
        .join(clickstream.users, "click_id")
        .groupBy("user_custom_id")
        .agg(
            *sum_columns("view_cnt"),
            count("*").alias("click_cnt"),
            F.sum("product_page").alias("product_view_cnt"),
            count_if(col("confirm_page") > 0).alias("converted_cnt"),
        )
    )


def visitor_segments(clickstream: Clickstream, k: int = 5) -> DataFrame:
    """Return `compute_user_activity` with a `segment` from 0 to `k` - 1, using k-means on standardized log counts.

    Centroids are initialized from `k` quantile buckets by view count, which MLlib's k-means does not support. The
    result is therefore never worse than those buckets, needs no random seed, and has stable segment ids across runs.
    """
    users = with_prefix_sum(
        compute_user_activity(clickstream),
        ["view_cnt", "user_custom_id"],
        "place",
        lit(1),
    )
    logs = [log1p(name) for name in COUNT_COLUMNS]
    user_cnt, means, stds = users.agg(
        count("*"), array(*map(avg, logs)), array(*map(F.std, logs))
    ).first()
    if user_cnt <= 1:
        return users.select("user_custom_id", *COUNT_COLUMNS, lit(0).alias("segment"))

    features = [
        (log - mean) / std if std > 1e-12 else lit(0.0)
        for log, mean, std in zip(logs, means, stds)
    ]
    user_features = users.withColumns(dict(zip(_FEATURE_COLUMNS, features)))
    # Many users have the same four counts, so run k-means on distinct points weighted by frequency.
    points = materialize(
        user_features.groupBy(
            *_FEATURE_COLUMNS, _quantile_bucket(user_cnt, k).alias("band")
        ).count()
    )
    return user_features.select(
        "user_custom_id", *COUNT_COLUMNS, _fit_kmeans(points).alias("segment")
    )


def _quantile_bucket(user_cnt: int, k: int) -> Column:
    """Map each rank (`place`) to one of `k` equal-sized buckets. As with `ntile`, the first buckets get the remainder."""
    bucket_size, remainder = divmod(user_cnt, k)
    boundaries = [
        bucket * bucket_size + min(bucket, remainder) for bucket in range(1, k)
    ]
    return sum(
        ((col("place") >= boundary).cast("int") for boundary in boundaries), lit(0)
    )


def _fit_kmeans(points: DataFrame) -> Column:
    """Run Lloyd's algorithm until nearly all users are closest to their own centroid. Return the segment expression."""
    centroids, _ = _update_centroids(points, col("band"), col("band"))
    segment = _nearest_centroid(centroids)
    centroids, _ = _update_centroids(points, segment, segment)
    for _ in range(_MAX_ITERATIONS):
        new_segment = _nearest_centroid(centroids)
        centroids, unchanged_fraction = _update_centroids(points, segment, new_segment)
        if unchanged_fraction >= _CONVERGENCE_THRESHOLD:
            return segment
        segment = new_segment
    raise ArithmeticError(f"The segments did not settle in {_MAX_ITERATIONS} steps.")


def _update_centroids(
    points: DataFrame, old_segment: Column, new_segment: Column
) -> tuple[Centroids, float]:
    """Return the centroid of each `new_segment` and the fraction of users whose assignment is unchanged."""
    means_sql = ", ".join(
        f"sum(count * {feature}) / sum(count)" for feature in _FEATURE_COLUMNS
    )
    agg_exprs = ["sum(count)", "sum(if(old = new, count, 0))", f"array({means_sql})"]
    segments = (
        points.withColumns({"old": old_segment, "new": new_segment})
        .groupBy("new")
        .agg(*map(expr, agg_exprs))
    )
    _, user_cnts, unchanged_cnts, centroids = zip(
        *sorted(segments.collect())
    )  # at most k rows
    return centroids, sum(unchanged_cnts) / sum(user_cnts)


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return the index of the centroid nearest to each point."""
    centroids_sql = ", ".join(
        f"array({', '.join(f'{value}D' for value in centroid)})"
        for centroid in centroids
    )
    distance_sql = " + ".join(
        f"pow({feature} - centre[{i}], 2)" for i, feature in enumerate(_FEATURE_COLUMNS)
    )
    return expr(
        f"array_min(transform(array({centroids_sql}), (centre, segment) -> struct({distance_sql}, segment))).segment"
    )
