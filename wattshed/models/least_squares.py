"""Ordinary least squares regression from sufficient statistics aggregated in Spark.

Categories are never one-hot encoded per row. Their terms in the normal equations are derived from per-category row
counts and means, and the highest-cardinality column is absorbed as a fixed effect before solving, so
thousands of cities cost little more than ten.

Full sets of indicators make the equations singular. MLlib's solver then returns one of many solutions, which varies
between runs; this solver is deterministic and reports when the solution is not unique.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.errors import DataCheckError
from wattshed.models.kernels import cross_products
from wattshed.session import run_concurrently

# Directions in which the standardised features have less variance than this are treated as constant.
RANK_TOLERANCE = 1e-10


@dataclass(frozen=True)
class LeastSquaresModel:
    """A fitted model. Category ``effects``, keyed by column and value, average 0; an unseen category also gets 0."""

    rows: int
    intercept: float
    coefficients: list[float]
    effects: dict[str, dict[str, float]]
    is_unique: bool


def fit_least_squares(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    category_cols: Sequence[str] = (),
) -> LeastSquaresModel | None:
    """Regress the target on the ``features`` SQL expressions and category columns. Return ``None`` for empty input."""
    return fit_before_cutoffs(df, features, target, F.lit(0), [1], category_cols).get(1)


def fit_before_cutoffs(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    fold: Column,
    cutoffs: Sequence[int],
    category_cols: Sequence[str] = (),
) -> dict[int, LeastSquaresModel]:
    """Fit one model per cutoff on the rows whose integer ``fold`` is below it, reusing the same aggregates.

    Partial aggregates are merged in Spark. Only the non-zero entries of each fit's normal equations are collected.
    """
    width = len(features) + 1
    # A single array column is much cheaper to transfer to Python than the equivalent separate columns.
    values = F.expr(f"array({', '.join([*features, target])})").alias("values")
    train_df = df.select(fold.cast("long").alias("fold"), values, *category_cols)

    def explode_cutoffs(stats_df: DataFrame) -> DataFrame:
        return stats_df.withColumn("cutoff", F.explode(F.lit(list(cutoffs)))).where(
            "fold < cutoff"
        )

    partition_stats_df = train_df.drop(*category_cols).mapInArrow(
        cross_products, "fold long, n long, mean array<double>, products array<double>"
    )
    cells = (
        explode_cutoffs(partition_stats_df)
        .select(
            "cutoff", "n", "mean", F.posexplode("products").alias("cell", "product")
        )
        .selectExpr(
            "cutoff",
            "cell",
            "n",
            "product",
            f"mean[int(cell / {width})] AS a",
            f"mean[cell % {width}] AS b",
        )
        .groupBy("cutoff", "cell")
        .agg(
            F.sum("product").alias("within_tasks"),
            F.expr("sum(n * a * b) - sum(n * a) * sum(n * b) / sum(n)").alias(
                "between_tasks"
            ),
            F.expr("min(a) < max(a) AND min(b) < max(b)").alias("means_differ"),
        )
        .selectExpr(
            "cutoff",
            "cell",
            "within_tasks + if(means_differ, between_tasks, 0) AS product",
        )
    )
    sums = F.array(*(F.sum(F.col("values")[index]) for index in range(width))).alias(
        "values"
    )
    fold_stats_df = train_df.groupBy("fold", *category_cols).agg(
        F.count("*").alias("n"), sums
    )
    groups = (
        explode_cutoffs(fold_stats_df)
        .groupBy("cutoff", *category_cols)
        .agg(F.sum("n").alias("n"), sums)
    )

    cells, groups = (
        table.to_pandas()
        for table in run_concurrently(df.sparkSession, cells.toArrow, groups.toArrow)
    )
    if not np.isfinite(cells["product"]).all():
        raise DataCheckError(
            "the training rows hold a null or a number that is not finite"
        )
    return {
        int(cutoff): _solve_normal_equations(
            pdf["product"].to_numpy().reshape(width, -1),
            groups[groups.cutoff == cutoff],
            category_cols,
        )
        for cutoff, pdf in cells.sort_values("cell").groupby("cutoff")
    }


def _solve_normal_equations(
    products: np.ndarray, groups: pd.DataFrame, category_cols: Sequence[str]
) -> LeastSquaresModel:
    """Fit from centred cross ``products`` (target last) and the count and sums per category combination in ``groups``."""
    counts = groups["n"].to_numpy()
    sums = np.stack(groups["values"])
    num_rows = int(counts.sum())
    num_features = len(products) - 1
    mean = sums.sum(axis=0) / num_rows
    deviations = (sums - np.outer(counts, mean)) * (products.diagonal() > 0)
    levels = {
        column: np.unique(groups[column], return_inverse=True)
        for column in category_cols
    }
    *encoded_cols, absorbed_col = sorted(
        category_cols, key=lambda column: len(levels[column][0])
    ) or [None]

    # Add the lower-cardinality columns to the features as centred one-hot indicators.
    one_hot = np.hstack(
        [
            np.empty((len(groups), 0)),
            *(np.eye(len(levels[c][0]))[levels[c][1]] for c in encoded_cols),
        ]
    )
    frequencies = counts @ one_hot / num_rows
    weighted = counts[:, None] * (one_hot - frequencies)
    cross_terms = (one_hot - frequencies).T @ deviations
    total_scatter = np.block(
        [[(one_hot - frequencies).T @ weighted, cross_terms], [cross_terms.T, products]]
    )

    # Within transformation: demeaning by each level of the absorbed column eliminates its fixed effects.
    level = (
        levels[absorbed_col][1] if absorbed_col else np.zeros(len(groups), dtype=int)
    )
    level_counts = np.bincount(level, counts)
    level_means = np.column_stack(
        [np.bincount(level, col) / level_counts for col in (*weighted.T, *deviations.T)]
    )
    within_scatter = total_scatter - level_means.T @ (
        level_counts[:, None] * level_means
    )

    scale = np.sqrt(
        np.where(total_scatter.diagonal() > 0, total_scatter.diagonal(), 1.0)
    )[:-1]
    eigenvalues, eigenvectors = np.linalg.eigh(
        within_scatter[:-1, :-1] / np.outer(scale, scale)
    )
    is_nonzero = eigenvalues > RANK_TOLERANCE
    component_weights = (
        eigenvectors[:, is_nonzero].T
        @ (within_scatter[:-1, -1] / scale)
        / eigenvalues[is_nonzero]
    )
    weights = eigenvectors[:, is_nonzero] @ component_weights / scale

    effects, offset = {}, 0
    for column in encoded_cols:
        col_slice = slice(offset, offset + len(levels[column][0]))
        effects[column], offset = (
            weights[col_slice] - frequencies[col_slice] @ weights[col_slice],
            col_slice.stop,
        )
    if absorbed_col:
        effects[absorbed_col] = level_means[:, -1] - level_means[:, :-1] @ weights
    coefficients = weights[len(weights) - num_features :]
    level_effects = {
        column: dict(zip(levels[column][0], effects[column].tolist()))
        for column in category_cols
    }
    is_unique = len(is_nonzero) - int(is_nonzero.sum()) == len(encoded_cols)
    return LeastSquaresModel(
        num_rows,
        float(mean[-1] - mean[:-1] @ coefficients),
        coefficients.tolist(),
        level_effects,
        is_unique,
    )
