"""Fact-to-dimension joins that handle skewed join keys, assuming few dimension rows per key.

Neither join uses a broadcast hint. Dimensions such as clicks grow with traffic, so Spark broadcasts one only when
it determines that it is small enough.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, pmod, sequence, when, xxhash64

from clickmart.functions.numbers import is_in_integers
from clickmart.operators.relational import approx_top_k
from clickmart.session import shuffle_partitions

# A key is hot if it accounts for at least 1/N of the rows, so there are at most N hot keys.
_HOT_KEY_DENOMINATOR = 100
_SALTS_PER_PARTITION = 8


def lookup_join(
    facts: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `facts` to `dimension` so that adaptive query execution (AQE) can split skewed partitions at runtime.

    AQE only does this when both sides come directly from a shuffle and nothing downstream relies on the join's
    partitioning. A dimension that was just grouped by the join key breaks that condition, leaving a hot key in a
    single task. Adding the key's hash to the join keys forces a dedicated shuffle on both sides.
    """
    return _join_on_route(facts, dimension, _key_hash(on), on, how)


def salted_lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
    census: DataFrame | None = None,
) -> DataFrame:
    """Run a `lookup_join`, salting hot keys by `salt_columns` to distribute their fact rows across all tasks.

    Only the dimension rows for hot keys are replicated. Detecting those keys takes one scan of `facts`, or of
    `census` if given: a table with the same keys that is cheaper to read. The extra scan pays off for event-level facts.
    """
    key_hash = _key_hash(on)
    hot_hashes = _find_hot_values(facts if census is None else census, key_hash)
    if not hot_hashes:
        return lookup_join(facts, dimension, on, how)

    salts_per_hot_key = _SALTS_PER_PARTITION * shuffle_partitions(facts.sparkSession)
    salt_cnt = when(is_in_integers(key_hash, hot_hashes), salts_per_hot_key).otherwise(
        1
    )
    salted_facts = facts.withColumn("_salt", pmod(xxhash64(*salt_columns), salt_cnt))
    replicated_dimension = dimension.withColumn(
        "_salt", explode(sequence(lit(0), salt_cnt - 1))
    )
    return _join_on_route(
        salted_facts, replicated_dimension, f"{key_hash} ^ _salt", on, how
    ).drop("_salt")


def _normalize_join_keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def _key_hash(on: str | Sequence[str]) -> str:
    """Build a SQL expression that hashes the join keys as strings, so equal int and bigint keys still match."""
    return (
        f"xxhash64({', '.join(f'string({key})' for key in _normalize_join_keys(on))})"
    )


def _find_hot_values(df: DataFrame, value_expr: str) -> list[int]:
    frequent_items = approx_top_k(
        df, value_expr, _HOT_KEY_DENOMINATOR, 20 * _HOT_KEY_DENOMINATOR
    ).collect()
    return [
        item
        for item, count, row_cnt in frequent_items
        if count * _HOT_KEY_DENOMINATOR >= row_cnt
    ]


def _join_on_route(
    left: DataFrame,
    right: DataFrame,
    route_expr: str,
    on: str | Sequence[str],
    how: str,
) -> DataFrame:
    left, right = (
        side.selectExpr("*", f"{route_expr} AS _route") for side in (left, right)
    )
    return left.join(right, ["_route", *_normalize_join_keys(on)], how).drop("_route")
