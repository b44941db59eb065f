"""Skew-resistant window operations, such as finding the next page within a click.

A plain window sorts all rows of a key in one task, and a bot's click can hold a third of all events. These
operators use sampled rows as split points. A hot key gets many split points, regardless of its distribution over
time, and its range slices are processed independently. One carry row per slice passes state across each boundary.

These operators read their input several times, so materialize it unless it is cheap to recompute.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc,
    asc_nulls_first,
    col,
    count_if,
    desc,
    desc_nulls_last,
    from_json,
    inline,
    lead,
    lit,
    min_by,
    sort_array,
    spark_partition_id,
    struct,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from clickmart.functions.numbers import is_in_integers
from clickmart.functions.times import period_index
from clickmart.session import materialize, shuffle_partitions

# Number of split points to sample. They are collected to the driver, so the count is capped regardless of data size.
_SPLITS_PER_PARTITION = 16
_MAX_SPLIT_POINTS = 30_000
_MAX_SAMPLE_FRACTION = 0.1

AggregateFn = Callable[[str], Column]


def with_next_value(
    df: DataFrame, key: str, order: Sequence[str], output_col: str, value: Column
) -> DataFrame:
    """Add `output_col` with the `value` of the key's next row in `order`, or null for its last row."""
    sliced = _with_range_slices(df, key, order).withColumn("_own", value)
    first_of_next_slice = lead("_own").over(Window.partitionBy(key).orderBy("_slice"))
    carry_rows = (
        sliced.where("_is_cut")
        .groupBy(key, "_slice")
        .agg(min_by("_own", struct(*order)).alias("_own"))
        .withColumns({"_own": first_of_next_slice, "_carried": lit(True)})
    )
    slice_window = Window.partitionBy(key, "_slice").orderBy(
        asc_nulls_first("_carried"), *order
    )
    return (
        sliced.unionByName(carry_rows, allowMissingColumns=True)
        .withColumn(output_col, lead("_own").over(slice_window))
        .where(col("_carried").isNull())
        .select(*df.columns, output_col)
    )


def with_running_aggregates(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    backwards: bool = False,
    **aggregates: tuple[AggregateFn, Column],
) -> DataFrame:
    """Add running aggregates per key in `order` (nulls first) or its reverse, including the current row.

    Specify each aggregate as `name=(agg_fn, value)`, where `agg_fn` is `F.sum`, `F.min` or `F.max`. The running
    maximum of a struct whose first field is a timestamp acts as an as-of join.
    """
    sliced = _with_range_slices(df, key, order).withColumns(
        {name: value for name, (_, value) in aggregates.items()}
    )
    agg_exprs = {name: agg_fn(name) for name, (agg_fn, _) in aggregates.items()}

    direction = desc if backwards else asc
    preceding_slices = (
        Window.partitionBy(key)
        .orderBy(direction("_slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_rows = (
        sliced.where("_is_cut")
        .groupBy(key, "_slice")
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
        .withColumns(
            {name: expr.over(preceding_slices) for name, expr in agg_exprs.items()}
        )
        .withColumn("_carried", lit(True))
    )
    running_window = (
        Window.partitionBy(key, "_slice")
        .orderBy(desc_nulls_last("_carried"), *map(direction, order))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        sliced.unionByName(carry_rows, allowMissingColumns=True)
        .withColumns(
            {name: expr.over(running_window) for name, expr in agg_exprs.items()}
        )
        .where(col("_carried").isNull())
        .select(*df.columns, *aggregates)
    )


def _with_range_slices(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Add `_is_cut` (whether the key has a split point) and `_slice` (non-decreasing in `order` within the key)."""
    split_cnt = min(
        _SPLITS_PER_PARTITION * shuffle_partitions(df.sparkSession), _MAX_SPLIT_POINTS
    )
    key_hash = xxhash64(key).alias(
        "key_hash"
    )  # The hash is faster to compare than the key.
    sort_keys = df.select(key_hash, *order)
    sample = sort_keys.sample(
        min(split_cnt / max(df.count(), 1), _MAX_SAMPLE_FRACTION), seed=0
    )
    splits_json, split_hashes = sample.selectExpr(
        "to_json(collect_list(struct(*)))", "collect_list(key_hash)"
    ).first()
    if not split_hashes:
        return df.withColumns({"_is_cut": lit(False), "_slice": lit(0)})

    split_points = sort_array(from_json(lit(splits_json), ArrayType(sort_keys.schema)))
    sort_key = struct(key_hash, *order)
    strides = lit([2**bit for bit in reversed(range(len(split_hashes).bit_length()))])

    def advance_search(index: Column, stride: Column) -> Column:
        return when(
            try_element_at(split_points, index + stride) <= sort_key, index + stride
        ).otherwise(index)

    is_split = is_in_integers(f"xxhash64({key})", split_hashes)
    slice_index = aggregate(
        strides, lit(0), advance_search
    )  # Binary search over the split points.
    return df.withColumn("_is_cut", is_split).withColumn(
        "_slice", when(col("_is_cut"), slice_index).otherwise(0)
    )


def with_prefix_sum(
    df: DataFrame, order: Sequence[str], output_col: str, value: Column
) -> DataFrame:
    """Add `output_col` with the global exclusive prefix sum of the integer `value`. `order` must have no ties.

    Slices are Spark range partitions. Only one total per partition is collected to the driver.
    """
    sliced = materialize(
        df.repartitionByRange(*order).withColumns(
            {"_slice": spark_partition_id(), "_own": value}
        )
    )
    totals = dict(sliced.groupBy("_slice").sum("_own").collect())
    offsets = accumulate(
        (totals.get(slice_id, 0) for slice_id in range(max(totals, default=0))),
        initial=0,
    )
    slice_offset = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        col("_slice")
    ]
    local_prefix_sum = F.sum("_own").over(
        Window.partitionBy("_slice").orderBy(*order)
    ) - col("_own")
    return sliced.select(
        *df.columns, (slice_offset + local_prefix_sum).alias(output_col)
    )


def max_sliding_window_count(
    counts: DataFrame, key: str, time_col: str, count_col: str, duration: timedelta
) -> DataFrame:
    """Return `peak_cnt` per key: the maximum sum of `count_col` in any half-open time window of length `duration`.

    Uses a sweep line: each row adds its count at its timestamp and subtracts it `duration` later, and the peak is
    the maximum running sum. Unlike a sliding window frame, the cost is independent of the number of rows per window.
    """
    increment = struct(col(time_col).alias("at"), col(count_col).alias("step"))
    decrement = struct(
        (col(time_col) + lit(duration)).alias("at"), (-col(count_col)).alias("step")
    )
    deltas = counts.select(key, inline(array(increment, decrement)))
    running_counts = with_running_aggregates(
        deltas, key, ["at", "step"], level=(F.sum, col("step"))
    )
    return running_counts.groupBy(key).agg(F.max("level").alias("peak_cnt"))


def merge_intervals(intervals: DataFrame, key: str, max_gap: timedelta) -> DataFrame:
    """Merge each key's intervals (`started_at`, `ended_at`, `hit_cnt`) that are at most `max_gap` apart.

    Intervals that start in the same period of length `max_gap` always merge, so they are pre-aggregated and
    the window processes at most one row per key and period.
    """
    agg_exprs = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    ]
    agg_exprs.append(F.sum("hit_cnt").alias("hit_cnt"))
    per_period = intervals.groupBy(
        key, period_index(col("started_at"), max_gap).alias("_period")
    ).agg(*agg_exprs)

    key_window = Window.partitionBy(key).orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        per_period.withColumn(
            "_opens",
            max_previous_end.isNull()
            | (col("started_at") > max_previous_end + lit(max_gap)),
        )
        .withColumn("_span_no", count_if("_opens").over(key_window))
        .groupBy(key, "_span_no")
        .agg(*agg_exprs)
        .drop("_span_no")
    )
