"""Top-N lists, ranks, exact quantiles and samples that avoid sorting a whole table or group in a single task.

Ranks and quantiles first count values in narrow, order-preserving bins (bands). The number of bands depends on
the value range, not on the row count. Cumulative counts give each band's starting offset, so values only need
to be sorted within their own band.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattshed.sources.scratch import materialize

# Each band has a relative width of about 1 / BAND_RESOLUTION.
BAND_RESOLUTION = 8192


def top_n_rows(df: DataFrame, limit: int, *order_by: str | Column) -> DataFrame:
    """Return the first ``limit`` rows in the given order, numbered from 1 in a leading ``place`` column."""
    top_rows = df.orderBy(*order_by).limit(limit)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def top_buildings(df: DataFrame, metric_col: str, limit: int) -> DataFrame:
    """Return the buildings with the highest ``metric_col``, breaking ties by lowest ID and sorting nulls last."""
    return top_n_rows(df, limit, F.desc_nulls_last(metric_col), "building_id")


def with_rank(df: DataFrame, value: Column, output_col: str) -> DataFrame:
    """Add a rank column: 1 plus the number of rows with a lower non-null value. Scans ``df`` twice.

    Only distinct values are ranked, so this scales to any number of tied rows.
    """
    with_value = df.withColumn("ranked_value", value)
    value_counts = (
        with_value.filter("ranked_value IS NOT NULL")
        .groupBy("ranked_value")
        .agg(F.count("*").alias("tied"))
    )
    banded = value_counts.withColumn("band", _band(F.col("ranked_value")))
    bands = banded.groupBy("band").agg(F.sum("tied").alias("in_band"))
    bands = bands.selectExpr(
        "band", "sum(in_band) OVER (ORDER BY band) - in_band AS rows_before"
    )
    rank = F.expr(
        "rows_before + sum(tied) OVER (PARTITION BY band ORDER BY ranked_value) - tied + 1"
    )
    ranks = materialize(
        banded.join(bands, "band").select("ranked_value", rank.alias(output_col))
    )
    return with_value.join(ranks, "ranked_value", "left").select(
        *df.columns, output_col
    )


def exact_quantiles(
    df: DataFrame, value_col: str, fractions: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and ``fraction`` with the linearly interpolated ``quantile`` of the non-null values.

    Scans ``df`` twice, and shuffles only the band counts and the few bands that contain a quantile.
    """
    banded = df.filter(F.isnotnull(value_col)).select(
        *by, F.col(value_col).alias("value"), _band(F.col(value_col)).alias("band")
    )
    last_position = F.sum("row_count").over(Window.partitionBy(*by)) - 1
    target_bands = (
        _cumulative_counts(banded, by, "band")
        .withColumn("last_position", last_position)
        .withColumn(
            "fraction",
            F.explode(
                F.lit([float(fraction) for fraction in dict.fromkeys(fractions)])
            ),
        )
        .withColumn("position", F.expr("fraction * last_position"))
        .filter(
            "rows_before <= ceil(position) AND floor(position) < rows_before + row_count"
        )
        .select(
            *by,
            "band",
            "fraction",
            "position",
            F.col("rows_before").alias("band_start"),
        )
    )
    # One group needs at most two bands per fraction, so broadcast. For many, Spark picks the join by materialized size.
    target_bands = materialize(target_bands) if by else F.broadcast(target_bands)
    value_counts = _cumulative_counts(
        banded.join(target_bands, [*by, "band"]),
        [*by, "fraction", "position", "band_start"],
        "value",
    )

    def value_at(position_expr: str) -> Column:
        return F.max(
            F.when(
                F.expr(f"band_start + rows_before <= {position_expr}"), F.col("value")
            )
        )

    lower = value_at("floor(position)")
    upper = value_at("ceil(position)")
    quantile = lower + (upper - lower) * F.expr("position - floor(position)")
    return (
        value_counts.groupBy(*by, "fraction", "position")
        .agg(quantile.alias("quantile"))
        .drop("position")
    )


def uniform_sample(
    df: DataFrame,
    sample_size: int,
    key_cols: Sequence[str],
    seed: int,
    by: Sequence[str] = (),
    row_count: int | None = None,
) -> DataFrame:
    """Sample the ``sample_size`` rows with the lowest key hash (``draw``) per group. Smaller groups are kept in full.

    The sample depends only on the keys and the seed, not on row order or partitioning. Scans ``df`` twice:
    the group size sets a hash threshold that filters to slightly more than ``sample_size`` rows before sorting.
    With a margin of ten standard deviations, the probability of keeping too few rows is below 1e-20. For
    ungrouped samples, passing ``row_count`` skips the first scan.
    """
    oversample_size = sample_size + 10 * math.sqrt(sample_size) + 100
    hashed = df.withColumn("draw", F.xxhash64(F.lit(seed), *key_cols) / 2.0**64 + 0.5)
    if not by:
        group_size = row_count or df.agg(F.count("*")).scalar()
        return (
            hashed.filter(F.col("draw") * group_size <= oversample_size)
            .orderBy("draw", *key_cols)
            .limit(sample_size)
        )
    group_sizes = materialize(df.groupBy(*by).agg(F.count("*").alias("group_size")))
    candidates = hashed.join(group_sizes, list(by)).filter(
        F.col("draw") * F.col("group_size") <= oversample_size
    )
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy("draw", *key_cols))
    return (
        candidates.withColumn("turn", row_number)
        .filter(F.col("turn") <= sample_size)
        .select(*hashed.columns)
    )


def _band(value: Column) -> Column:
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * BAND_RESOLUTION)


def _cumulative_counts(df: DataFrame, by: Sequence[str], order_col: str) -> DataFrame:
    """Count the rows at (``row_count``) and below (``rows_before``) each non-null ``order_col`` value, per group."""
    counts = (
        df.filter(F.isnotnull(order_col))
        .groupBy(*by, order_col)
        .agg(F.count("*").alias("row_count"))
    )
    cumulative_window = (
        Window.partitionBy(*by)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return counts.withColumn(
        "rows_before", F.sum("row_count").over(cumulative_window) - F.col("row_count")
    )
