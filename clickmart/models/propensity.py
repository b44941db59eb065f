"""Purchase propensity scoring for clicks, using features available at landing time."""

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, lit

from clickmart.feeds import DEVICE
from clickmart.functions.times import timestamp_literal
from clickmart.plans.clickstream import Clickstream
from clickmart.session import materialize

LANDING_FEATURES = ("utm_source", "utm_campaign", "browser_name")
FEATURES = (*LANDING_FEATURES, "device_type", "os_name")

# L2 regularization strength. It does not scale with the data, so it only shrinks the coefficients of rare values.
_PRIOR_PRECISION = 10.0


def purchase_propensity(clickstream: Clickstream, train_before: datetime) -> DataFrame:
    """Score clicks that have a device row, using logistic regression trained on those started before `train_before`."""
    is_train = (col("started_at") < timestamp_literal(train_before)).alias("is_train")
    clicks = clickstream.clicks(*LANDING_FEATURES).join(
        clickstream.current(DEVICE), "click_id"
    )
    clicks = materialize(clicks.select("click_id", is_train, "converted", *FEATURES))
    return _with_score(clicks).select("click_id", "is_train", "converted", "score")


def _with_score(clicks: DataFrame) -> DataFrame:
    # Aggregate identical clicks into one weighted example so the cost per optimizer iteration does not grow with traffic.
    label = col("converted").cast("double").alias("label")
    train_df = materialize(clicks.where("is_train").groupBy(*FEATURES, label).count())

    click_cnt, base_rate = train_df.agg(
        F.sum("count"), F.sum(col("count") * col("label")) / F.sum("count")
    ).first()
    if base_rate in (None, 0, 1):
        return clicks.withColumn("score", lit(base_rate or 0.0))

    vocab_size = (
        train_df.unpivot([], list(FEATURES), "feature", "value").distinct().count()
    )
    encoder = CountVectorizer(
        inputCol="tokens", outputCol="features", vocabSize=vocab_size
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=_PRIOR_PRECISION / click_cnt,
        standardization=False,
        maxIter=50,
        tol=1e-4,
    )
    tokens = array(*[concat(lit(f"{name}="), name) for name in FEATURES])
    model = Pipeline(stages=[encoder, regression]).fit(
        train_df.withColumn("tokens", tokens)
    )
    return model.transform(clicks.withColumn("tokens", tokens)).withColumn(
        "score", vector_to_array("probability")[1]
    )
