"""Connected components for graphs with long paths and high-degree nodes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from clickmart.operators.joins import lookup_join
from clickmart.session import materialize
from clickmart.sources.folders import Scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the edge list (`a`, `b`) with its `component`, identified by one of its member nodes.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020). Each pass maps every node to the neighbour with
    the lowest hash, including itself, until no edges remain. Every pass shrinks the graph by a roughly constant
    factor, so even a path of n nodes takes only O(log n) passes.

    The first pass only maps nodes to `b` endpoints. Put high-degree nodes in `b` to contract their edges in one pass.
    """
    with Scratch(edges.sparkSession) as scratch:
        edges, mappings = edges.select("a", "b"), []
        while not mappings or not edges.isEmpty():
            mappings.append(
                scratch.stage(_find_min_neighbours(edges, pass_no=len(mappings)))
            )
            edges = scratch.stage(_contract_edges(edges, mappings[-1]))

        labels = mappings.pop().toDF("node", "component")
        for mapping in reversed(mappings):
            joined = lookup_join(
                mapping, labels.withColumnRenamed("node", "target"), "target", "left"
            )
            labels = joined.select(
                "node", coalesce("component", "target").alias("component")
            )
        return materialize(labels)


def _find_min_neighbours(edges: DataFrame, pass_no: int) -> DataFrame:
    a, b = (
        struct(
            xxhash64(lit(pass_no), endpoint).alias("hash"), col(endpoint).alias("name")
        )
        for endpoint in "ab"
    )
    return (
        edges.select(
            explode(array("a", "b")).alias("node"),
            (least(a, b) if pass_no else b).alias("lowest"),
        )
        .groupBy("node")
        .agg(F.min("lowest")["name"].alias("target"))
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in "ab":
        edges = lookup_join(edges, mapping.toDF(endpoint, f"new_{endpoint}"), endpoint)
    non_loop_edges = edges.where(col("new_a") != col("new_b"))
    return non_loop_edges.select(
        least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
    ).distinct()
