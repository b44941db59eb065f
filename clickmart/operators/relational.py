"""Deduplication, ranking, distinct counts and frequent values."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    grouping_id,
    lit,
    spark_partition_id,
)

from clickmart.session import materialize, shuffle_partitions


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def top_k_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return each group's first `k` rows by `order`, such as ["total DESC", "name"], numbered from 1 in `rank_col`.

    Spark applies the limit on both sides of the shuffle, so a task sends at most `k` rows of any group.
    """
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)}"
    return rows.selectExpr("*", f"row_number() OVER ({window}) AS {rank_col}").where(
        f"{rank_col} <= {k}"
    )


def latest_by_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the highest `order`.

    The result is partitioned and sorted by `keys`, so a join on them needs no further shuffle.
    """
    return top_k_per_group(
        rows, keys, [f"{name} DESC" for name in order], 1, "_rank"
    ).drop("_rank")


def distinct_counts(
    rows: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    count_col: str,
    total_col: str,
) -> DataFrame:
    """Return the exact distinct count of `value_col` per group as `count_col`, and overall as `total_col`."""
    counts = materialize(
        rows.groupingSets([group_cols, []], *group_cols).agg(
            count_distinct(value_col).alias(count_col),
            (grouping_id() > 0).alias("_is_total"),
        )
    )
    total = counts.where("_is_total").select(count_col).scalar()
    return counts.where(~col("_is_total")).select(
        *group_cols, count_col, total.alias(total_col)
    )


def approx_top_k(
    rows: DataFrame, value_expr: str, k: int, max_items_tracked: int
) -> DataFrame:
    """Return a SQL expression's `k` most frequent values as `item`, with estimated `count` and exact `total_cnt`.

    Each task builds a sketch of `max_items_tracked` values. Sketches are merged in two levels, so no task merges
    more than about the square root of the number of sketches.
    """
    merge_group = spark_partition_id() % math.isqrt(
        shuffle_partitions(rows.sparkSession)
    )
    return (
        rows.select(expr(value_expr).alias("value"), merge_group.alias("merger"))
        .groupBy("merger")
        .agg(
            expr(f"approx_top_k_accumulate(value, {max_items_tracked}) AS sketch"),
            count("*").alias("row_cnt"),
        )
        .groupBy(
            lit("all").alias("scope")
        )  # Without a grouping key, Spark fails to merge an empty task's sketches.
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.sum("row_cnt").alias("total_cnt"),
        )
        .selectExpr(f"inline(approx_top_k_estimate(sketch, {k}))", "total_cnt")
    )
