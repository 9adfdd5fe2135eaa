"""Export of the dashboard data mart as typed CSV tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.functions.dates import build_date_dimension
from wattshed.models.regressors import LINEAR
from wattshed.operators.cleaning import with_registration
from wattshed.operators.profiling import count_repeated_keys
from wattshed.operators.tables import require_zero_counts, create_summary_df
from wattshed.plans.anomaly_detection import detect
from wattshed.plans.anomaly_reports import FLAGS_TABLE
from wattshed.plans.forecasting import FORECAST_TABLE, demand_model, forecast_demand
from wattshed.portfolio import Portfolio
from wattshed.session import map_concurrently, run_concurrently
from wattshed.sources.csv_files import read_csv, write_csv
from wattshed.sources.warehouse import Warehouse

MART_PATH = "mart/dashboard"
MANIFEST_SCHEMA = "table_name string, row_count bigint, first_date date, last_date date, buildings bigint, orphan_rows bigint"

# The dashboard's relationships and lookups require these keys to be unique.
DIMENSION_KEYS = {
    "dim_building": ["building_id"],
    "dim_date": ["calendar_date"],
    "dim_emission_factor": ["energy_source", "effective_date"],
}


def dashboard_mart_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = LINEAR,
) -> DataFrame:
    """Publish the dashboard's nine tables as CSV files and return a manifest computed from the written files.

    Anomaly flags and the forecast are read from ``data_dir`` if a refresh stored them there, and are computed
    otherwise.
    """
    portfolio = Portfolio(spark, data_dir).pin_readings()
    source = portfolio.raw.warehouse

    def load_or_compute_flags() -> DataFrame:
        return (
            source.read(FLAGS_TABLE)
            if source.has(FLAGS_TABLE)
            else detect(portfolio).flags()
        )

    def load_or_compute_forecast() -> DataFrame:
        if source.has(FORECAST_TABLE):
            return source.read(FORECAST_TABLE)
        return forecast_demand(portfolio, demand_model(portfolio, model_name))

    tables = {
        "dim_building": portfolio.buildings,
        "dim_date": build_date_dimension(
            spark, portfolio.period.start, portfolio.period.forecast_end
        ),
        "dim_emission_factor": portfolio.factors,
        "fact_energy": portfolio.readings,
        "fact_weather": portfolio.weather,
        "fact_energy_cost": portfolio.tariffs,
        "fact_maintenance": portfolio.tickets,
    }
    tables["anomaly_flags"], tables["energy_forecast"] = run_concurrently(
        spark, load_or_compute_flags, load_or_compute_forecast
    )
    return export_tables(Warehouse(spark, output_dir), tables)


def export_tables(warehouse: Warehouse, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Write the tables as CSV, replacing the previous export only after all of them pass read-back validation.

    This ensures the dashboard never reads a mix of old and new tables.
    """
    spark = warehouse.spark
    with warehouse.publishing(MART_PATH) as staging_dir:

        def export_table(name: str) -> tuple:
            path = f"{staging_dir}/{name}.csv"
            write_csv(tables[name], path)
            exported_df = read_csv(spark, path, tables[name].schema)
            if name in DIMENSION_KEYS:
                require_zero_counts(
                    {
                        "repeated_keys": count_repeated_keys(
                            exported_df, DIMENSION_KEYS[name]
                        )
                    },
                    name,
                )
            return name, *_compute_export_stats(exported_df, tables["dim_building"])

        manifest = create_summary_df(
            spark,
            map_concurrently(spark, export_table, tables).values(),
            MANIFEST_SCHEMA,
        )
    return manifest


def _compute_export_stats(exported_df: DataFrame, buildings: DataFrame) -> tuple:
    """Return an exported table's row count, first and last date, building count and orphan row count.

    The checksum references every column, forcing the strict reader to parse each value as its declared type.
    """
    date_column = next(
        (F.col(name) for name, dtype in exported_df.dtypes if dtype == "date"),
        F.lit(None).cast("date"),
    )
    agg_exprs = [
        F.count("*").alias("n"),
        F.min(date_column).alias("first_date"),
        F.max(date_column).alias("last_date"),
        F.bit_xor(F.xxhash64(*exported_df.columns)).alias("checksum"),
    ]
    if "building_id" not in exported_df.columns:
        return *exported_df.agg(*agg_exprs).first()[:-1], None, None
    totals = with_registration(
        exported_df.groupBy("building_id").agg(*agg_exprs), buildings
    ).selectExpr(
        "coalesce(sum(n), 0)",
        "min(first_date)",
        "max(last_date)",
        "count(*)",
        "coalesce(sum(if(is_registered, 0, n)), 0)",
        "bit_xor(checksum)",
    )
    return totals.first()[:-1]
