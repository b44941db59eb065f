"""Product recommendations using cluster-based collaborative filtering.

The model is a mixture of multinomials fitted by expectation maximization (EM). Each cluster is a probability
distribution over products, and each user is assumed to belong to one of a few clusters. Cost scales with the number
of distinct (user, product) views: there is no product self-join, and users are joined only to candidate products.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    col,
    count,
    desc,
    exp,
    explode,
    expr,
    least,
    lit,
    posexplode,
    sequence,
    transform,
    zip_with,
)

from clickmart.functions.pages import is_product
from clickmart.functions.times import timestamp_literal
from clickmart.operators.joins import lookup_join
from clickmart.operators.relational import top_k_per_group
from clickmart.operators.sequences import with_running_aggregates
from clickmart.plans.clickstream import Clickstream
from clickmart.session import materialize

# Weight per view that is spread evenly across clusters, so every cluster ranks the full catalog.
_SMOOTHING = 0.1

# A user's initial affinity for every cluster. Viewing the cluster's seed product adds 1.
_BASE_PULL = 1e-3

# Candidates grow with products viewed, so bots cause skew. Generate them in blocks of this size across several tasks.
_PLACES_PER_BLOCK = 256


def product_recommendations(
    clickstream: Clickstream,
    train_before: datetime,
    top_k: int = 5,
    num_clusters: int = 24,
    num_iterations: int = 2,
) -> DataFrame:
    """Recommend the `top_k` most probable unseen products for each user with product views before `train_before`.

    Each of the `num_clusters` clusters is seeded with one of the most viewed products. `score` is the product's
    probability in the user's cluster.
    """
    views = clickstream.views.where(
        is_product() & (col("event_timestamp") < timestamp_literal(train_before))
    )
    click_products = views.select("click_id", "page_url_path").distinct()
    interactions = materialize(
        lookup_join(click_products, clickstream.users, "click_id")
        .drop("click_id")
        .distinct()
    )

    popular_products = (
        interactions.groupBy("page_url_path")
        .count()
        .orderBy(desc("count"), "page_url_path")
    )
    seeds = [row.page_url_path for row in popular_products.head(num_clusters)] or [""]
    seed_index = array_position(lit(seeds), col("page_url_path")) - 1
    affinity = _aggregate_by_cluster(
        f"count_if(seed_no = {{}}) + {_BASE_PULL}D", len(seeds)
    ).alias("pull")
    users = (
        interactions.withColumn("seed_no", seed_index)
        .groupBy("user_custom_id")
        .agg(count("*").alias("seen_cnt"), affinity)
    )
    for _ in range(num_iterations):
        probabilities = _fit_cluster_probabilities(interactions, users, len(seeds))
        users = _fit_user_affinities(interactions, probabilities, len(seeds))
    return _recommend_unseen_products(users, probabilities, interactions, top_k)


def _aggregate_by_cluster(agg_template: str, num_clusters: int) -> Column:
    """Build an array with one SQL aggregate per cluster, substituting the cluster index for `{}` in `agg_template`."""
    return expr(
        f"array({', '.join(agg_template.format(cluster) for cluster in range(num_clusters))})"
    )


def _fit_cluster_probabilities(
    interactions: DataFrame, users: DataFrame, num_clusters: int
) -> DataFrame:
    """Estimate each product's probability (`chance`) in each cluster (M-step).

    A user's total weight scales with the square root of their product count, which limits the influence of bots.
    """
    total_affinity = aggregate("pull", lit(0.0), lambda acc, x: acc + x)
    affinities = users.select(
        "user_custom_id", "seen_cnt", "pull", total_affinity.alias("total")
    )
    mass = _aggregate_by_cluster(
        f"sum((pull[{{}}] / total + {_SMOOTHING / num_clusters}D) / sqrt(seen_cnt))",
        num_clusters,
    )
    masses = materialize(
        lookup_join(interactions, affinities, "user_custom_id")
        .groupBy("page_url_path")
        .agg(mass.alias("mass"))
    )
    totals = masses.agg(_aggregate_by_cluster("sum(mass[{}])", num_clusters)).first()[0]
    probability = zip_with(
        "mass", lit(totals).cast("array<double>"), lambda mass, total: mass / total
    )
    return masses.select("page_url_path", probability.alias("chance"))


def _fit_user_affinities(
    interactions: DataFrame, probabilities: DataFrame, num_clusters: int
) -> DataFrame:
    """Estimate each user's affinity (`pull`) for each cluster (E-step).

    Affinity is the likelihood of the user's viewed products under a cluster, relative to their most likely cluster.
    """
    return (
        lookup_join(interactions, probabilities, "page_url_path")
        .groupBy("user_custom_id")
        .agg(
            count("*").alias("seen_cnt"),
            _aggregate_by_cluster("sum(ln(chance[{}]))", num_clusters).alias("fit"),
        )
        .withColumn(
            "pull",
            transform(
                "fit", lambda log_likelihood: exp(log_likelihood - array_max("fit"))
            ),
        )
    )


def _recommend_unseen_products(
    users: DataFrame, probabilities: DataFrame, interactions: DataFrame, top_k: int
) -> DataFrame:
    """Return the `top_k` unseen products from each user's most likely cluster.

    For a user who has viewed n products, only the cluster's top n + `top_k` need to be considered.
    """
    scored = probabilities.select(
        "page_url_path", posexplode("chance").alias("taste", "score")
    )
    scored = scored.withColumn("best_first", -col("score"))
    rankings = with_running_aggregates(
        scored, "taste", ["best_first", "page_url_path"], place=(F.sum, lit(1))
    )
    blocks = users.select(
        "user_custom_id",
        (array_position("fit", array_max("fit")) - 1).cast("int").alias("taste"),
        (col("seen_cnt") + top_k).alias("last_place"),
    ).withColumn(
        "first_place", explode(sequence(lit(1), "last_place", lit(_PLACES_PER_BLOCK)))
    )
    ranks = sequence(
        "first_place", least(col("first_place") + _PLACES_PER_BLOCK - 1, "last_place")
    )
    candidates = blocks.hint("rebalance").select(
        "user_custom_id", "taste", explode(ranks).alias("place")
    )
    unseen = lookup_join(candidates, rankings, ["taste", "place"]).join(
        interactions, ["user_custom_id", "page_url_path"], "left_anti"
    )
    recommendations = top_k_per_group(
        unseen, ["user_custom_id"], ["place"], top_k, "pick_no"
    )
    return recommendations.select("user_custom_id", "pick_no", "page_url_path", "score")
