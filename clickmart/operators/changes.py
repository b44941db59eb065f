"""Changelog operators that represent changes between loads as rows with signed weights.

A changelog has `load_id` and `weight` columns. Summing the weights up to a load gives the table's snapshot as of
that load. Joins and counts of changelogs are themselves changelogs, so a single pass computes the effect of every
load on a report.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, inline, lag, lit, struct

from clickmart.operators.joins import salted_lookup_join


def states_to_changelog(
    states: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Convert one state per key and load to a changelog: each change inserts the new state and retracts the old one."""
    state = struct(*columns)
    previous = lag(state).over(Window.partitionBy(key).orderBy("load_id"))
    deltas = array(
        struct(state.alias("state"), lit(1).alias("weight")),
        struct(col("_previous").alias("state"), lit(-1).alias("weight")),
    )
    return (
        states.withColumn("_previous", previous)
        .where(~state.eqNullSafe(col("_previous")))
        .select(key, "load_id", inline(deltas))
        .where(col("state").isNotNull())
        .select(key, "state.*", "load_id", "weight")
    )


def join_changelogs(
    left: DataFrame, right: DataFrame, on: str, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Return the changelog of the inner join. Each matched pair takes effect at the later of its two loads.

    If `left` may have skewed keys, pass the columns to salt by as `spread_by`.
    """
    right = right.withColumnsRenamed({"load_id": "_load_id", "weight": "_weight"})
    joined = (
        salted_lookup_join(left, right, on, spread_by)
        if spread_by
        else left.join(right, on)
    )
    change_columns = {
        "load_id": greatest("load_id", "_load_id"),
        "weight": col("weight") * col("_weight"),
    }
    return joined.withColumns(change_columns).drop("_load_id", "_weight")


def net_changes(changes: DataFrame, *columns: str) -> DataFrame:
    """Compute the net row count change per `columns` and load, dropping groups that net to zero."""
    return (
        changes.groupBy(*columns, "load_id")
        .agg(F.sum("weight").alias("weight"))
        .where(col("weight") != 0)
    )
