"""Seasonal z-scores and anomaly summaries.

The summaries accept any flags DataFrame with one row per building-day and the columns ``electricity_kwh``,
``elec_zscore`` and ``anomaly_flag``, whether the flag comes from a threshold or the isolation forest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.functions.stats import holds, zscore
from wattshed.operators.ranking import top_buildings
from wattshed.operators.tables import create_summary_df
from wattshed.sources.schemas import BUILDING_DAY, EMERGENCY
from wattshed.sources.scratch import materialize

ZSCORE_THRESHOLD = 3.5
SCORE_COLUMNS = [*BUILDING_DAY, "electricity_kwh", "elec_zscore"]


def with_zscores(readings: DataFrame) -> DataFrame:
    """Add electricity z-scores per building (``annual_zscore``) and per building and month of year (``elec_zscore``).

    The seasonal ``elec_zscore`` avoids flagging every hot summer as an anomaly.
    """
    return (
        readings.withColumn("annual_zscore", zscore("electricity_kwh", "building_id"))
        .withColumn("month_of_year", F.month("reading_date"))
        .withColumn(
            "elec_zscore", zscore("electricity_kwh", "building_id, month_of_year")
        )
    )


def with_threshold_flag(
    readings: DataFrame, threshold: float = ZSCORE_THRESHOLD
) -> DataFrame:
    """Add the z-scores and an ``anomaly_flag`` based only on the seasonal z-score, so no model is required."""
    return with_zscores(readings).withColumn(
        "anomaly_flag", holds(F.abs("elec_zscore") > threshold)
    )


def flag_by_threshold(
    readings: DataFrame, threshold: float = ZSCORE_THRESHOLD
) -> DataFrame:
    """Return a flags DataFrame based on the seasonal z-score threshold."""
    return with_threshold_flag(readings, threshold).select(
        *SCORE_COLUMNS, "anomaly_flag"
    )


def rank_buildings(
    flags: DataFrame, buildings: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the buildings with the most anomaly days, along with the portfolio-wide anomaly count and rate."""
    counts = materialize(
        flags.groupBy("building_id").agg(
            F.count_if("anomaly_flag").alias("anomaly_days"), F.count("*").alias("days")
        )
    )
    building_stats = counts.join(buildings, "building_id").selectExpr(
        "building_id",
        "building_type",
        "anomaly_days",
        "anomaly_days / days AS anomaly_rate",
    )
    return top_buildings(building_stats, "anomaly_days", limit).withColumns(
        {
            "portfolio_anomaly_days": counts.selectExpr("sum(anomaly_days)").scalar(),
            "portfolio_anomaly_rate": counts.selectExpr(
                "sum(anomaly_days) / sum(days)"
            ).scalar(),
        }
    )


def count_by_month(flags: DataFrame) -> DataFrame:
    """Return the reading count, anomaly count and mean absolute z-score of anomalies for all twelve months."""
    counts = flags.groupBy(F.month("reading_date").alias("month_of_year")).agg(
        F.count("*").alias("readings"),
        F.count_if("anomaly_flag").alias("anomaly_days"),
        F.avg(F.when(F.col("anomaly_flag"), F.abs("elec_zscore"))).alias(
            "mean_abs_zscore"
        ),
    )
    months = create_summary_df(
        flags.sparkSession, [(month,) for month in range(1, 13)], "month_of_year int"
    )
    return months.join(F.broadcast(counts), "month_of_year", "left").fillna(
        0, ["readings", "anomaly_days"]
    )


def severity_histogram(flags: DataFrame, num_bins: int = 20) -> DataFrame:
    """Count anomalies by signed z-score in equal-width bins. Only the last bin includes its upper edge."""
    scores = materialize(flags.filter("anomaly_flag").select("elec_zscore"))
    low, high = scores.agg(F.min("elec_zscore"), F.max("elec_zscore")).first()
    if low is None:
        edges = []
    else:
        low, high = (low, high) if low < high else (low - 0.5, high + 0.5)
        edges = [*(low + (high - low) * i / num_bins for i in range(num_bins)), high]
    bins = create_summary_df(
        flags.sparkSession,
        zip(range(1, num_bins + 1), edges, edges[1:]),
        "bin_no int, lower_edge double, upper_edge double",
    )
    bin_no = F.expr(
        " + ".join(["1", *(f"int(elec_zscore >= {edge!r}D)" for edge in edges[1:-1])])
    )
    counts = scores.groupBy(bin_no.alias("bin_no")).agg(
        F.count("*").alias("anomaly_days")
    )
    return bins.join(F.broadcast(counts), "bin_no", "left").fillna(0, ["anomaly_days"])


def match_maintenance(
    flags: DataFrame, tickets: DataFrame, within_days: int = 7
) -> DataFrame:
    """Match each anomaly to its building's maintenance tickets from that day through ``within_days`` days later.

    Tickets are pre-aggregated by day and each anomaly is exploded over its date window for an equi-join, so the
    cost stays linear even for a building with many tickets.
    """
    daily_tickets = tickets.groupBy("building_id", "maintenance_date").agg(
        F.count("*").alias("tickets"),
        F.count_if(F.col("issue_type") == EMERGENCY).alias("emergencies"),
    )
    window_dates = F.sequence("reading_date", F.date_add("reading_date", within_days))
    matches = materialize(
        flags.filter("anomaly_flag")
        .withColumn("maintenance_date", F.explode(window_dates))
        .join(daily_tickets, ["building_id", "maintenance_date"], "left")
        .fillna(0, ["tickets", "emergencies"])
        .groupBy(*SCORE_COLUMNS)
        .agg(
            F.sum("tickets").alias("tickets"),
            (F.sum("tickets") > 0).alias("has_maintenance"),
            (F.sum("emergencies") > 0).alias("has_emergency"),
        )
    )

    def compute_rate(flag_col: str) -> Column:
        return matches.agg(F.avg(F.col(flag_col).cast("double"))).scalar()

    return matches.withColumns(
        {
            "maintenance_rate": compute_rate("has_maintenance"),
            "emergency_rate": compute_rate("has_emergency"),
        }
    )
