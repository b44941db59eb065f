"""Markov chain models of page transitions within a click and traffic source transitions across clicks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least, lit, when, zeroifnull

from clickmart.functions.numbers import safe_divide
from clickmart.functions.pages import CONFIRMATION
from clickmart.operators.joins import lookup_join
from clickmart.operators.linear import solve_linear_systems
from clickmart.operators.sequences import with_next_value
from clickmart.plans.clickstream import Clickstream
from clickmart.plans.sessions import count_page_transitions
from clickmart.session import materialize


def page_importance(clickstream: Clickstream, damping: float = 0.85) -> DataFrame:
    """Compute each page's inbound transition count and its PageRank, with edges weighted by transition count.

    Teleportation and dangling nodes contribute uniformly to all pages, so they only scale the result. It is enough
    to solve with a constant of 1 for every page and normalize afterwards.
    """
    transitions = count_page_transitions(clickstream)
    outbound_cnt = when(col("to_path").isNotNull(), col("move_cnt"))
    pages = transitions.groupBy("from_path").agg(F.sum(outbound_cnt).alias("out_cnt"))
    edges = lookup_join(transitions.dropna(), pages, "from_path").select(
        col("to_path").alias("state"),
        col("from_path").alias("next"),
        (damping * safe_divide("move_cnt", "out_cnt")).alias("weight"),
    )
    scores = solve_linear_systems(edges, _indicator_vector(pages, "from_path"))

    in_degrees = transitions.groupBy(col("to_path").alias("state")).agg(
        F.sum("move_cnt").alias("in_cnt")
    )
    return scores.join(in_degrees, "state", "left").select(
        col("state").alias("page_url_path"),
        zeroifnull("in_cnt").alias("in_cnt"),
        safe_divide("value", scores.agg(F.sum("value")).scalar()).alias("importance"),
    )


def page_conversion_chance(clickstream: Clickstream) -> DataFrame:
    """Compute each page's view count and the probability of reaching the confirmation page from it before exiting."""
    transitions = count_page_transitions(clickstream)
    pages = transitions.groupBy("from_path").agg(F.sum("move_cnt").alias("view_cnt"))
    is_confirmation = col("from_path") == CONFIRMATION
    edges = lookup_join(
        transitions.dropna().where(~is_confirmation), pages, "from_path"
    ).select(
        col("from_path").alias("state"),
        col("to_path").alias("next"),
        safe_divide("move_cnt", "view_cnt").alias("weight"),
    )
    probabilities = solve_linear_systems(
        edges, _indicator_vector(pages.where(is_confirmation), "from_path")
    )
    probability = when(is_confirmation, 1.0).otherwise(
        least(zeroifnull("value"), lit(1.0))
    )
    return pages.join(
        probabilities.withColumnRenamed("state", "from_path"), "from_path", "left"
    ).select(
        col("from_path").alias("page_url_path"), "view_cnt", probability.alias("chance")
    )


def source_removal_effect(clickstream: Clickstream) -> DataFrame:
    """Compute each source's click count and removal effect: the fraction of conversions lost if journeys ended there.

    A journey is a user's clicks up to a conversion. Removing a source loses the journeys that reach it and then
    convert. Both quantities derive from the expected number of visits from each source to every other, so one set
    of equations covers all sources. The effect is null if no journey converts.
    """
    transitions = _count_source_transitions(clickstream)
    sources = materialize(
        transitions.groupBy("state").agg(
            F.sum("step_cnt").alias("touch_cnt"), F.sum("won_cnt").alias("won_cnt")
        )
    )
    edges = lookup_join(transitions.dropna().drop("won_cnt"), sources, "state").select(
        "state", "next", safe_divide("step_cnt", "touch_cnt").alias("weight")
    )
    expected_visits = solve_linear_systems(
        edges, _indicator_vector(sources, "state").withColumn("system", col("state"))
    )

    conversion_rates = sources.select(
        col("state").alias("system"),
        safe_divide("won_cnt", "touch_cnt").alias("win_rate"),
    )
    source_stats = (
        lookup_join(expected_visits, conversion_rates, "system")
        .groupBy("state")
        .agg(
            F.sum(col("value") * col("win_rate")).alias("win_chance"),
            F.sum(when(col("system") == col("state"), col("value"))).alias(
                "touches_per_journey"
            ),
        )
    )
    lost_conversions = col("touch_cnt") / col("touches_per_journey") * col("win_chance")
    return sources.join(source_stats, "state").select(
        col("state").alias("utm_source"),
        "touch_cnt",
        safe_divide(lost_conversions, sources.agg(F.sum("won_cnt")).scalar()).alias(
            "removal_effect"
        ),
    )


def _count_source_transitions(clickstream: Clickstream) -> DataFrame:
    """Count click-to-click transitions from source `state` to source `next`, which is null at the end of a journey."""
    clicks = clickstream.clicks("utm_source").join(clickstream.users, "click_id")
    clicks = materialize(
        clicks.select(
            "user_custom_id", "started_at", "first_event_id", "utm_source", "converted"
        )
    )
    return materialize(
        with_next_value(
            clicks,
            "user_custom_id",
            ["started_at", "first_event_id"],
            "next",
            col("utm_source"),
        )
        .groupBy(
            col("utm_source").alias("state"),
            when(~col("converted"), col("next")).alias("next"),
        )
        .agg(count("*").alias("step_cnt"), count_if("converted").alias("won_cnt"))
    )


def _indicator_vector(states: DataFrame, state_column: str) -> DataFrame:
    """Build the right-hand side of a single linear system, with a constant of 1 for each given state."""
    return states.select(
        lit("").alias("system"),
        col(state_column).alias("state"),
        lit(1.0).alias("constant"),
    )
