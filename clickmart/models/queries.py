"""Query entry points that run the models on a data folder. See `clickmart.sources.inputs` for the input tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from clickmart.models import (
    forecast,
    identity,
    propensity,
    recommendations,
    segments,
    walks,
)
from clickmart.plans.clickstream import Clickstream

# Default training cutoffs. Later traffic is held out for evaluation.
TRAIN_BEFORE = datetime(2025, 4, 14)
FORECAST_START = date(2025, 4, 21)


def visitor_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group user ids linked by shared cookies."""
    return identity.visitor_identity_groups(Clickstream.from_folder(spark, data_dir))


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over observed page transitions."""
    return walks.page_importance(Clickstream.from_folder(spark, data_dir))


def page_conversion_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of reaching the confirmation page from each page."""
    return walks.page_conversion_chance(Clickstream.from_folder(spark, data_dir))


def source_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of conversions that would be lost by removing each traffic source."""
    return walks.source_removal_effect(Clickstream.from_folder(spark, data_dir))


def purchase_propensity(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Predict each click's purchase probability from features available at landing time."""
    return propensity.purchase_propensity(
        Clickstream.from_folder(spark, data_dir), train_before
    )


def visitor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by activity and purchases."""
    return segments.visitor_segments(Clickstream.from_folder(spark, data_dir))


def product_recommendations(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Recommend five unseen products for each user."""
    return recommendations.product_recommendations(
        Clickstream.from_folder(spark, data_dir), train_before
    )


def hourly_traffic_forecast(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Return a one-week forecast of hourly clicks alongside the actuals."""
    return forecast.hourly_traffic_forecast(
        Clickstream.from_folder(spark, data_dir), start
    )
