"""Extracts for the dashboard visuals, precomputed for every year and city slicer combination."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattshed.operators.measures import BUILDING_KEYS, evaluate_measures
from wattshed.operators.tables import ALL, union_all
from wattshed.portfolio import Portfolio
from wattshed.slicers import Slicers
from wattshed.sources.scratch import materialize
from wattshed.sources.warehouse import Warehouse

EXTRACTS_TABLE = "mart/slicer_extracts"
SLICER_COLUMNS = ["year_slicer", "city_slicer"]
EXTRACT_MEASURES = [
    "total_energy_kwh",
    "total_electricity_kwh",
    "total_renewable_kwh",
    "total_carbon_kg",
    "electricity_carbon_kg",
    "gas_carbon_kg",
    "total_cost",
    "peak_demand_kw",
]

# Maps grouping columns to chart specs: (visual name, item expression, amount expression).
CHARTS = {
    ("month",): [
        ("energy_trend", "month", "sum(total_energy_kwh)"),
        ("carbon_trend", "month", "sum(total_carbon_kg)"),
    ],
    ("building_type",): [("energy_by_type", "building_type", "sum(total_energy_kwh)")],
    (): [
        ("carbon_by_source", "'Electricity'", "sum(electricity_carbon_kg)"),
        ("carbon_by_source", "'Natural Gas'", "sum(gas_carbon_kg)"),
    ],
}
TOP_LISTS = [
    ("top_energy", "building_id", "sum(total_energy_kwh)"),
    ("top_cost", "building_id", "sum(total_cost)"),
    ("top_peak", "building_id", "max(peak_demand_kw)"),
    (
        "top_renewable",
        "building_id",
        "try_divide(sum(total_renewable_kwh), sum(total_electricity_kwh))",
    ),
]
VISUALS = tuple(
    dict.fromkeys(spec[0] for specs in (*CHARTS.values(), TOP_LISTS) for spec in specs)
)


def dashboard_slicer_extracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the dashboard's trends, breakdowns and top-ten lists by year and city, with rollups over both."""
    return Warehouse(spark, output_dir).write(
        EXTRACTS_TABLE, _build_extracts(Portfolio(spark, data_dir), VISUALS, Slicers())
    )


def dashboard_visual(
    spark: SparkSession,
    data_dir: str,
    visual: str = "energy_trend",
    slicers: Slicers = Slicers(),
    limit: int = 10,
) -> DataFrame:
    """Compute the data for one dashboard visual with the given slicers."""
    if visual not in VISUALS:
        raise ValueError(f"unknown visual {visual!r}; choose from {list(VISUALS)}")
    extracts = _build_extracts(Portfolio(spark, data_dir), [visual], slicers, limit)
    return extracts.filter(
        (F.col("year_slicer") == ALL) & (F.col("city_slicer") == ALL)
    ).drop(*SLICER_COLUMNS, "visual")


def _build_extracts(
    portfolio: Portfolio, visuals: Sequence[str], slicers: Slicers, limit: int = 10
) -> DataFrame:
    """Build the requested extracts from a shared building-month aggregate, so readings are scanned only once."""
    monthly_measures = materialize(
        evaluate_measures(
            portfolio, EXTRACT_MEASURES, [*BUILDING_KEYS, "month_start"], slicers
        )
    )
    exploded_df = (
        monthly_measures.withColumn("month", F.date_format("month_start", "yyyy-MM"))
        .withColumn(
            "year_slicer",
            F.explode(F.array(F.year("month_start").cast("string"), F.lit(ALL))),
        )
        .withColumn("city_slicer", F.explode(F.array("city", F.lit(ALL))))
    )

    def aggregate_visuals(
        group_keys: Sequence[str], specs: list[tuple[str, str, str]]
    ) -> DataFrame:
        structs_sql = ", ".join(
            "struct('{}' AS visual, {} AS item, {} AS amount)".format(*spec)
            for spec in specs
        )
        aggregated_df = exploded_df.groupBy(*SLICER_COLUMNS, *group_keys).agg(
            F.expr(f"array({structs_sql}) AS rows")
        )
        return aggregated_df.select(*SLICER_COLUMNS, F.inline("rows")).filter(
            F.col("visual").isin(list(visuals))
        )

    def has_requested_visual(specs: list[tuple[str, str, str]]) -> bool:
        return any(name in visuals for name, _, _ in specs)

    null_rank = F.lit(None).cast("int")
    extracts = [
        aggregate_visuals(*chart).withColumn("place", null_rank)
        for chart in CHARTS.items()
        if has_requested_visual(chart[1])
    ]
    if has_requested_visual(TOP_LISTS):
        # Spark also applies the window group limit before the shuffle, so no task receives all candidates for a ranking.
        rank_window = Window.partitionBy(*SLICER_COLUMNS, "visual").orderBy(
            F.round("amount", 6).desc(), "item"
        )
        ranked_df = (
            aggregate_visuals(["building_id"], TOP_LISTS)
            .dropna()
            .withColumn("place", F.row_number().over(rank_window))
        )
        extracts.append(ranked_df.filter(F.col("place") <= limit))
    return union_all(extracts)
