"""Data quality plans: profile the raw tables, clean them, and report the remaining issues."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattshed.functions.stats import detection_scores, holds, alias_columns
from wattshed.operators import cleaning, profiling
from wattshed.operators.constraints import count_violations
from wattshed.operators.enrichment import labelled_days
from wattshed.operators.tables import (
    unpivot_metrics,
    count_where,
    require_zero_counts,
    union_all,
)
from wattshed.period import Period
from wattshed.portfolio import Portfolio
from wattshed.session import map_concurrently, run_concurrently
from wattshed.sources.inputs import RawTables
from wattshed.sources.schemas import BUILDING_DAY, MEASURES, STAR_TABLES
from wattshed.sources.scratch import materialize
from wattshed.sources.warehouse import Warehouse

# The columns whose values must exist in dim_building.
FOREIGN_KEYS = [
    ("fact_energy", "building_id"),
    ("fact_energy_cost", "building_id"),
    ("fact_maintenance", "building_id"),
    ("fact_weather", "city"),
]

CLEANING_STEPS = [
    "drop_duplicates",
    "null_negative_electricity",
    "cap_occupancy",
    "impute_electricity",
    "impute_gas",
    "impute_occupancy",
    "impute_temperature",
]


def raw_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each known type of data quality issue in the raw tables. Read-only, with one scan per table."""
    raw = RawTables(spark, data_dir)
    return _build_profile(raw, _count_delivery_issues(raw["fact_energy"]))


def referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orphan rows and distinct keys whose building or city is missing from ``dim_building``."""
    raw = RawTables(spark, data_dir)
    return _count_orphans(raw, profiling.tally(raw["fact_energy"], "building_id"))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate the curated schema's constraints, for each column of the six raw tables."""
    raw = RawTables(spark, data_dir)
    period = Period.of(spark)
    buildings = raw["dim_building"]
    return union_all(
        count_violations(raw[table], buildings, period).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table in STAR_TABLES
    )


def duplicate_reading_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the building-days with duplicate readings; ``versions`` above 1 means their values conflict."""
    raw_readings = RawTables(spark, data_dir)["fact_energy"]
    # Counting by key first is cheap, and avoids distinct counts for the many days without duplicates.
    duplicate_keys = materialize(
        raw_readings.groupBy(*BUILDING_DAY).count().filter("count > 1").drop("count")
    )
    return (
        raw_readings.join(duplicate_keys, BUILDING_DAY, "left_semi")
        .groupBy(*BUILDING_DAY)
        .agg(
            (F.count("*") - 1).alias("extra_rows"),
            F.count_distinct("record_id").alias("record_ids"),
            F.min("record_id").alias("kept_record_id"),
            F.count_distinct(F.struct(*MEASURES)).alias("versions"),
            F.min("electricity_kwh").alias("min_electricity_kwh"),
            F.max("electricity_kwh").alias("max_electricity_kwh"),
        )
    )


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each building's date ranges with no readings. Across a gap, row-based lags differ from calendar lags."""
    raw = RawTables(spark, data_dir)
    days = (
        raw["fact_energy"]
        .filter(Period.of(spark).covers("reading_date"))
        .select(*BUILDING_DAY)
        .distinct()
    )
    next_day = F.lead("reading_date").over(
        Window.partitionBy("building_id").orderBy("reading_date")
    )
    gaps = days.withColumn("next_day", next_day).select(
        "building_id",
        F.date_add("reading_date", 1).alias("gap_start"),
        F.date_sub("next_day", 1).alias("gap_end"),
        (F.datediff("next_day", "reading_date") - 1).alias("missing_days"),
    )
    return gaps.filter("missing_days > 0").join(
        raw["dim_building"].select("building_id"), "building_id"
    )


def clean_energy_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the readings deduplicated by building-day, with invalid values corrected and nulls imputed."""
    cleaned = cleaning.clean_readings(RawTables(spark, data_dir)["fact_energy"])
    return Warehouse(spark, output_dir).write("cleaned/fact_energy", cleaned)


def clean_weather(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the weather with missing temperatures imputed from the city's climate normal, and log their count."""
    weather = RawTables(spark, data_dir)["fact_weather"]
    warehouse = Warehouse(spark, output_dir)
    cleaned, _ = run_concurrently(
        spark,
        lambda: warehouse.write(
            "cleaned/fact_weather", cleaning.impute_temperatures(weather)
        ),
        lambda: warehouse.write(
            "reports/weather_change_log", _build_weather_change_log(weather)
        ),
    )
    return cleaned


def flag_statistical_outliers(
    spark: SparkSession, data_dir: str, threshold: float = cleaning.OUTLIER_THRESHOLD
) -> DataFrame:
    """Flag electricity outliers in the cleaned readings by per-building modified z-score, without dropping them."""
    flagged = cleaning.flag_outliers(
        cleaning.clean_readings(RawTables(spark, data_dir)["fact_energy"]), threshold
    )
    return flagged.select(
        *BUILDING_DAY,
        "electricity_kwh",
        "median_kwh",
        "mad_kwh",
        "modified_zscore",
        "is_statistical_outlier",
    )


def cleaning_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows each cleaning step affects. Issues in dropped duplicates are not counted."""
    raw = RawTables(spark, data_dir)
    raw_readings = raw["fact_energy"]
    return _build_change_log(
        raw,
        cleaning.deduplicate_readings(raw_readings),
        raw_readings.agg(F.count("*")).scalar(),
    )


def imputation_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each adjusted value with its raw value and cleaning rule, to distinguish measured from imputed data."""
    repaired = cleaning.repair_readings(
        cleaning.deduplicate_readings(RawTables(spark, data_dir)["fact_energy"])
    )
    provenance_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"raw_{name}").alias("raw_value"),
            F.col(name).alias("clean_value"),
            F.col(f"rule_{name}").alias("fix_rule"),
        )
        for name in cleaning.IMPUTED_MEASURES
    ]
    adjusted = repaired.filter(
        F.coalesce(*[f"rule_{name}" for name in cleaning.IMPUTED_MEASURES]).isNotNull()
    )
    return adjusted.select(
        *BUILDING_DAY, F.inline(F.array(*provenance_structs))
    ).filter("fix_rule IS NOT NULL")


def cleaning_parity_check(
    spark: SparkSession, data_dir: str, tolerance: float = 1e-6
) -> DataFrame:
    """List the building-days that differ between lenient cleaning and the curated load, with the mismatch type."""
    portfolio = Portfolio(spark, data_dir)

    def select_with_prefix(df: DataFrame, prefix: str) -> DataFrame:
        compared_columns = [*MEASURES, "is_statistical_outlier"]
        return df.select(
            *BUILDING_DAY,
            *[F.col(name).alias(f"{prefix}_{name}") for name in compared_columns],
        )

    cleaned = select_with_prefix(
        cleaning.flag_outliers(cleaning.clean_readings(portfolio.raw["fact_energy"])),
        "cleaned",
    )
    max_abs_diff = F.greatest(
        *[F.expr(f"abs(cleaned_{name} - curated_{name})") for name in MEASURES]
    )
    mismatch_type = (
        F.when(F.isnull("curated_electricity_kwh"), "rejected")
        .when(max_abs_diff > tolerance, "value")
        .when(
            F.expr("cleaned_is_statistical_outlier <> curated_is_statistical_outlier"),
            "flag",
        )
    )
    output_columns = [
        f"{prefix}_{name}"
        for name in ("electricity_kwh", "occupancy_rate")
        for prefix in ("cleaned", "curated")
    ]
    return (
        cleaned.join(
            select_with_prefix(portfolio.readings, "curated"), BUILDING_DAY, "left"
        )
        .select(*BUILDING_DAY, mismatch_type.alias("difference"), *output_columns)
        .filter("difference IS NOT NULL")
    )


def outlier_flag_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the statistical outlier flag against the confirmed faults, including those that have no reading."""
    portfolio = Portfolio(spark, data_dir)
    flagged = portfolio.readings.filter("is_statistical_outlier").select(
        *BUILDING_DAY, F.lit(True).alias("flagged")
    )
    labelled = labelled_days(portfolio.labels).withColumn("labelled", F.lit(True))
    counts = count_where(
        flagged.join(labelled, BUILDING_DAY, "full"),
        {
            "labelled_days": F.col("labelled"),
            "flagged_days": F.col("flagged"),
            "caught_days": F.col("flagged") & F.col("labelled"),
        },
    )
    return counts.withColumns(
        detection_scores("caught_days", "flagged_days", "labelled_days")
    )


def data_quality_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile, clean and flag the raw tables into the processed layer; return issue counts before and after.

    Unlike the curated load, this job rejects no building-days. It fails before overwriting any processed table if
    post-cleaning validation fails. The raw readings are scanned twice, once for cleaning and once for per-building
    counts; all reports derive from those two results.
    """
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    raw.check_schemas(STAR_TABLES)

    def clean_and_validate_readings() -> DataFrame:
        flagged = cleaning.flag_outliers(
            cleaning.repair_readings(cleaning.deduplicate_readings(raw["fact_energy"]))
        )
        raw_values = F.struct(
            *(F.col(f"raw_{name}").alias(name) for name in cleaning.IMPUTED_MEASURES)
        ).alias("raw")
        df = materialize(
            flagged.select(
                *cleaning.CLEANED_COLUMNS, "is_statistical_outlier", raw_values
            )
        )
        validate_cleaned_rows(
            df,
            "building_id",
            cleaning.IMPUTED_MEASURES,
            ["electricity_kwh < 0", "occupancy_rate > 1"],
        )
        return df

    def clean_and_validate_weather() -> DataFrame:
        df = cleaning.impute_temperatures(raw["fact_weather"])
        validate_cleaned_rows(df, "city", ["temperature_f"], [])
        return df

    readings, weather, reading_counts = run_concurrently(
        spark,
        clean_and_validate_readings,
        clean_and_validate_weather,
        partial(_write_profile, raw, warehouse),
    )
    raw_row_count = reading_counts.agg(
        F.coalesce(F.sum("row_count"), F.lit(0))
    ).scalar()
    tables = {f"processed/{name}": raw[name] for name in STAR_TABLES} | {
        "processed/fact_energy": readings.drop("raw"),
        "processed/fact_weather": weather,
        "reports/cleaning_change_log": _build_change_log(
            raw, readings.select("raw.*"), raw_row_count
        ),
    }
    written = map_concurrently(
        spark, lambda name: warehouse.write(name, tables[name]), tables
    )

    count_exprs = {
        **profiling.reading_fault_counts(),
        "statistical_outliers": F.count_if("is_statistical_outlier"),
    }
    counts_after_cleaning = [
        written["processed/fact_energy"].agg(*alias_columns(count_exprs)),
        profiling.count_missing_temperatures(written["processed/fact_weather"]),
    ]
    return (
        union_all(
            unpivot_metrics(counts, "check_name", "rows_after")
            for counts in counts_after_cleaning
        )
        .join(warehouse.read("reports/quality_profile"), "check_name", "left")
        .select("check_name", F.col("check_count").alias("rows_before"), "rows_after")
    )


def validate_cleaned_rows(
    df: DataFrame,
    group_key: str,
    imputed_columns: list[str],
    invalid_conditions: list[str],
) -> None:
    """Fail if a row matches any of ``invalid_conditions``, or has a null that could be imputed from its group."""
    checks = {
        f"fillable null in {name}": F.count(name).between(1, F.count("*") - 1)
        for name in imputed_columns
    }
    checks |= {
        condition: holds(F.bool_or(F.expr(condition)))
        for condition in invalid_conditions
    }
    group_flags = df.groupBy(group_key).agg(*alias_columns(checks))
    require_zero_counts(
        count_where(group_flags, {name: F.col(name) for name in checks})
        .first()
        .asDict(),
        f"cleaning by {group_key}",
    )


def _count_delivery_issues(raw_readings: DataFrame) -> DataFrame:
    out_of_range_count = F.count_if(
        ~F.expr(Period.of(raw_readings.sparkSession).covers("reading_date"))
    )
    return profiling.tally(
        raw_readings,
        "building_id",
        **profiling.reading_fault_counts(),
        date_out_of_range=out_of_range_count,
    )


def _write_profile(raw: RawTables, warehouse: Warehouse) -> DataFrame:
    """Write the quality profile and orphan counts, and return the materialized per-building counts both use."""
    reading_counts = materialize(_count_delivery_issues(raw["fact_energy"]))
    warehouse.write("reports/quality_profile", _build_profile(raw, reading_counts))
    warehouse.write("reports/orphan_counts", _count_orphans(raw, reading_counts))
    return reading_counts


def _build_profile(raw: RawTables, reading_counts: DataFrame) -> DataFrame:
    buildings = raw["dim_building"]
    metrics_by_table = {
        "fact_energy": profiling.count_with_orphans(
            reading_counts, buildings, orphans="orphan_building"
        ),
        "fact_weather": profiling.count_missing_temperatures(raw["fact_weather"]),
        "dim_building": buildings.agg(
            F.count_distinct("building_type").alias("distinct_building_types"),
            F.count_distinct("city").alias("distinct_cities"),
        ),
    }
    return union_all(
        unpivot_metrics(metrics, "check_name", "check_count").select(
            F.lit(table).alias("table_name"), "*"
        )
        for table, metrics in metrics_by_table.items()
    )


def _count_orphans(raw: RawTables, reading_counts: DataFrame) -> DataFrame:
    def count_table_orphans(table: str, key: str) -> DataFrame:
        key_counts = (
            reading_counts
            if table == "fact_energy"
            else profiling.tally(raw[table], key)
        )
        orphan_counts = profiling.count_orphans(key_counts, key, raw["dim_building"])
        return orphan_counts.select(F.lit(f"{table}.{key}").alias("relationship"), "*")

    return union_all(count_table_orphans(table, key) for table, key in FOREIGN_KEYS)


def _build_change_log(
    raw: RawTables, deduplicated: DataFrame, raw_row_count: Column
) -> DataFrame:
    """Count the rows affected by each cleaning step. ``deduplicated`` must hold the raw, unrepaired values."""
    fault_conditions = profiling.value_faults()
    affected_counts = count_where(
        deduplicated,
        {
            "kept": F.lit(True),
            "null_negative_electricity": fault_conditions["negative_electricity"],
            "cap_occupancy": fault_conditions["occupancy_over_1"],
            "impute_electricity": fault_conditions["missing_electricity"]
            | fault_conditions["negative_electricity"],
            "impute_gas": fault_conditions["missing_gas"],
            "impute_occupancy": fault_conditions["missing_occupancy"],
        },
    )
    duplicate_count = raw_row_count - F.col("kept")
    reading_changes = unpivot_metrics(
        affected_counts.withColumn("drop_duplicates", duplicate_count).drop("kept"),
        "step_name",
        "rows_affected",
    )
    step_no = F.array_position(F.lit(CLEANING_STEPS), F.col("step_name")).cast("int")
    return union_all(
        [reading_changes, _build_weather_change_log(raw["fact_weather"])]
    ).select(step_no.alias("step_no"), "*")


def _build_weather_change_log(weather: DataFrame) -> DataFrame:
    missing_counts = profiling.count_missing_temperatures(weather).toDF(
        "impute_temperature"
    )
    return unpivot_metrics(missing_counts, "step_name", "rows_affected")
