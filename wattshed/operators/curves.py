"""Per-group quadratic least-squares regression, solved in closed form from aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Number of evenly spaced points over the observed range in the grid search for the curve's minimum.
GRID_POINTS = 200


def fit_quadratics(
    df: DataFrame, group_col: str, x: Column, y: Column, overall: str
) -> DataFrame:
    """Fit y = coef_2 x^2 + coef_1 x + coef_0 per group, and across all groups under the label ``overall``.

    Also returns the row count ``n``, the Pearson ``correlation`` and ``lowest_x``, the grid point with the lowest
    fitted value. Fit results are null for groups with fewer than three distinct x values or a constant y.

    Intended for a low-cardinality x, such as daily temperature: rows are pre-aggregated by x, so the window that
    mean-centres them processes only one row per group and value.
    """
    stats_by_x = df.groupBy(group_col, x.alias("x")).agg(
        F.count("*").alias("n"),
        F.avg(y).alias("y"),
        F.var_pop(y).alias("y_variance"),
        F.min(y).alias("y_min"),
        F.max(y).alias("y_max"),
    )
    group_window = Window.partitionBy(group_col, "is_overall")

    def weighted_mean(name: str) -> Column:
        return F.sum(F.col(name) * F.col("n")).over(group_window) / F.sum("n").over(
            group_window
        )

    centred_df = (
        stats_by_x.withColumn("is_overall", F.explode(F.lit([False, True])))
        .withColumn(
            group_col, F.when(F.col("is_overall"), overall).otherwise(F.col(group_col))
        )
        .withColumns({"x_mean": weighted_mean("x"), "y_mean": weighted_mean("y")})
        .withColumns({"u": F.expr("x - x_mean"), "v": F.expr("y - y_mean")})
    )
    moment_exprs = {
        "uu": "u * u",
        "uuu": "u * u * u",
        "uuuu": "u * u * u * u",
        "uv": "u * v",
        "uuv": "u * u * v",
    }
    moment_exprs["vv"] = "v * v + y_variance"
    moments = centred_df.groupBy(group_col, "is_overall").agg(
        F.sum("n").alias("n"),
        F.max("x_mean").alias("x_mean"),
        F.max("y_mean").alias("y_mean"),
        F.min("x").alias("x_min"),
        F.max("x").alias("x_max"),
        ((F.count_distinct("x") >= 3) & (F.min("y_min") < F.max("y_max"))).alias(
            "is_curve"
        ),
        *[
            F.expr(f"sum(n * ({product})) / sum(n)").alias(name)
            for name, product in moment_exprs.items()
        ],
    )
    # Solve the normal equations for v = bend * (u^2 - uu) + tilt * u using Cramer's rule.
    determinant = "if(is_curve, uu * (uuuu - uu * uu) - uuu * uuu, NULL)"
    fitted_df = moments.withColumns(
        {
            "bend": F.expr(f"try_divide(uu * uuv - uuu * uv, {determinant})"),
            "tilt": F.expr(
                f"try_divide((uuuu - uu * uu) * uv - uuu * uuv, {determinant})"
            ),
            "grid": F.expr(
                f"transform(sequence(0, {GRID_POINTS - 1}), i -> x_min + (x_max - x_min) * i / {GRID_POINTS - 1})"
            ),
        }
    )
    argmin_expr = "array_min(transform(grid, x -> struct((bend * (x - x_mean) + tilt) * (x - x_mean) AS y, x AS x))).x"
    return fitted_df.selectExpr(
        group_col,
        "n",
        "if(is_curve, try_divide(uv, sqrt(uu * vv)), NULL) AS correlation",
        "bend AS coef_2",
        "tilt - 2 * bend * x_mean AS coef_1",
        "y_mean + bend * (x_mean * x_mean - uu) - tilt * x_mean AS coef_0",
        f"if(bend IS NULL, NULL, {argmin_expr}) AS lowest_x",
    )
