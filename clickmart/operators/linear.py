"""Solver for sparse linear systems arising from random walks: x[state] = constant[state] + sum of weight * x[next].

Vectors are DataFrames of `system`, `state` and `value`, where a missing row is 0. Matrix-vector multiplication is a
join and an aggregation, and only dot products are collected to the driver.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr

from clickmart.operators.joins import lookup_join
from clickmart.operators.relational import union_all
from clickmart.session import materialize
from clickmart.sources.folders import Scratch

# The accepted residual norm and the GMRES target, both relative to the solution norm.
_TOLERANCE = 1e-12
_TARGET_TOLERANCE = 1e-14

# Krylov basis size for each GMRES cycle. The solver raises an error if it has not converged after the last one.
_BASIS_SIZES = (48, 96, 192, 384, 768)

# Each round halves every chain, so this limit covers any realistic chain length.
_MAX_COMPRESSION_ROUNDS = 64


def solve_linear_systems(edges: DataFrame, constants: DataFrame) -> DataFrame:
    """Solve one or more systems that share the same edges, returning `system`, `state` and nonzero `value`.

    `edges` holds `state`, `next` and `weight`, and `constants` holds one `constant` per `system` and `state`.
    Identifiers must be strings, numbers must be non-negative, and every walk must be able to terminate.

    Uses restarted GMRES. Unlike fixed-point iteration, it is not slowed by the nearly absorbing cycles bots create.
    """
    with Scratch(edges.sparkSession) as scratch:
        terms = edges.unionByName(
            constants.withColumnRenamed("constant", "weight"), allowMissingColumns=True
        )
        terms = _compress_chains(scratch.stage(terms), scratch)
        edges = terms.select("state", "next", "weight").dropna()
        solution = constants = terms.select(
            "system", "state", col("weight").alias("value")
        ).dropna()

        for basis_size in (*_BASIS_SIZES, None):
            residual = _sum_vectors(
                constants,
                _multiply_matrix_vector(edges, solution),
                solution.withColumn("value", -col("value")),
            )
            residual_norm, solution_norm = _l2_norm(residual), _l2_norm(solution)
            if residual_norm <= _TOLERANCE * solution_norm:
                return materialize(solution.where(col("value") > 0))
            if basis_size:
                solution = _sum_vectors(
                    solution,
                    _run_gmres_cycle(
                        edges, residual, residual_norm, solution_norm, basis_size
                    ),
                )
    raise ArithmeticError(
        f"The walk did not settle: a misfit of {residual_norm:g} is left."
    )


def _compress_chains(terms: DataFrame, scratch: Scratch) -> DataFrame:
    """Return an equivalent system with self-loops removed and edges bypassing states that have one outgoing edge.

    A term is an edge or, where `next` is null, a constant. Without this, GMRES needs one iteration per chain state.
    """
    for _ in range(_MAX_COMPRESSION_ROUNDS):
        state_stats = terms.groupBy("state").agg(
            expr("count_if(next != state) = 1 AS is_passage"),
            expr("1 - sum(if(next = state, weight, 0)) AS leaving"),
        )
        non_loop_terms = lookup_join(
            terms.where("NOT next <=> state"), state_stats, "state"
        )
        staged = scratch.stage(
            non_loop_terms.selectExpr(
                "state", "next", "system", "weight / leaving AS weight", "is_passage"
            )
        )
        chain_terms = staged.where("is_passage").selectExpr(
            "state AS next", "struct(next, system, weight) AS beyond"
        )
        if lookup_join(staged, chain_terms, "next", "left_semi").isEmpty():
            break
        terms = scratch.stage(
            lookup_join(staged, chain_terms, "next", "left")
            .selectExpr(
                "state",
                "weight",
                "coalesce(beyond, struct(next, system, 1d AS weight)) AS beyond",
            )
            .groupBy("state", "beyond.next", "beyond.system")
            .agg(expr("sum(weight * beyond.weight) AS weight"))
            .where(col("weight") > 0)
        )
    return staged


def _run_gmres_cycle(
    edges: DataFrame,
    residual: DataFrame,
    residual_norm: float,
    solution_norm: float,
    basis_size: int,
) -> DataFrame:
    """Run one GMRES cycle and return the correction in the Krylov subspace that minimizes the residual.

    Each row stores its own entries of all basis vectors. Rounding causes some loss of orthogonality, which is
    harmless because the actual Gram matrix is computed and used.
    """
    gram, hessenberg = np.zeros((2, basis_size + 1, basis_size + 1))
    basis_df = residual.withColumns(
        {"value": col("value") / residual_norm, "basis": array().cast("array<double>")}
    )
    for step in range(basis_size + 1):
        basis_df = _extend_krylov_basis(edges, basis_df, step)
        size = step + 1
        gram[step, :size], image_dots, image_norm_sq = _dot_products(basis_df)
        gram[:size, step] = gram[step, :size]

        eigenvalues, eigenvectors = np.linalg.eigh(gram[:size, :size])
        gram_factor = np.sqrt(eigenvalues.clip(0))[:, None] * eigenvectors.T
        rhs = gram_factor[:, 0] * residual_norm
        lhs = gram_factor @ hessenberg[:size, :step]
        coefficients = np.linalg.lstsq(lhs, rhs)[0]
        if step == basis_size or np.linalg.norm(
            rhs - lhs @ coefficients
        ) <= _TARGET_TOLERANCE * max(solution_norm, np.linalg.norm(coefficients)):
            return basis_df.select(
                "system",
                "state",
                _linear_combination([*coefficients, 0]).alias("value"),
            )

        hessenberg[:size, step] = projection = np.linalg.lstsq(
            gram[:size, :size], image_dots
        )[0]
        hessenberg[size, step] = orthogonal_norm = np.sqrt(
            max(
                image_norm_sq - projection @ image_dots,
                np.finfo(float).eps * image_norm_sq,
            )
        )
        basis_df = basis_df.select(
            "system",
            "state",
            "basis",
            (
                (col("image") - _linear_combination(projection))
                / float(orthogonal_norm)
            ).alias("value"),
        )


def _extend_krylov_basis(edges: DataFrame, basis_df: DataFrame, step: int) -> DataFrame:
    """Append the vector `value` to `basis` and add its `image` under I - W, where W is the edge weight matrix."""
    extended = basis_df.selectExpr(
        "system", "state", "value", "array_append(basis, value) AS basis"
    )
    negated_product = _multiply_matrix_vector(edges, basis_df).withColumn(
        "value", -col("value")
    )
    basis = expr(f"coalesce(first(basis, true), array_repeat(0d, {step + 1})) AS basis")
    combined = extended.unionByName(negated_product, allowMissingColumns=True)
    return materialize(
        combined.groupBy("system", "state").agg(basis, F.sum("value").alias("image"))
    )


def _dot_products(basis_df: DataFrame) -> tuple[np.ndarray, np.ndarray, float]:
    """Return each basis vector's dot products with the last vector and its image, and the image's squared norm."""
    entries = basis_df.selectExpr(
        "posexplode(basis) AS (place, entry)", "element_at(basis, -1) AS last", "image"
    )
    sums = entries.groupBy("place").agg(
        *map(expr, ("sum(entry * last)", "sum(entry * image)", "sum(image * image)"))
    )
    _, last_vector_dots, image_dots, squared_norms = np.array(sorted(sums.collect())).T
    return last_vector_dots, image_dots, squared_norms[0]


def _linear_combination(coefficients: np.ndarray | list[float]) -> Column:
    literals = ", ".join(f"{coefficient:.17e}d" for coefficient in coefficients)
    return expr(
        f"aggregate(zip_with(basis, array({literals}), (a, b) -> a * b), 0d, (a, b) -> a + b)"
    )


def _multiply_matrix_vector(edges: DataFrame, vector: DataFrame) -> DataFrame:
    joined = lookup_join(
        edges, vector.selectExpr("system", "state AS next", "value"), "next"
    )
    return joined.selectExpr("system", "state", "weight * value AS value")


def _sum_vectors(*vectors: DataFrame) -> DataFrame:
    return materialize(
        union_all(vectors).groupBy("system", "state").agg(F.sum("value").alias("value"))
    )


def _l2_norm(vector: DataFrame) -> float:
    return vector.selectExpr("sqrt(zeroifnull(sum(value * value)))").first()[0]
