"""Clean raw readings: deduplicate, correct invalid values, impute nulls and flag outliers.

Invalid values are corrected; statistical outliers are flagged but never modified.

Gateway retries can skew the raw data arbitrarily towards one building, so rows are first deduplicated by
building *and* day. Each building then has at most one row per calendar day, which makes it safe to partition by
building once and compute all medians and downstream steps without another shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.functions.stats import parse_expressions
from wattshed.operators.tables import repartition_by_keys
from wattshed.period import Period
from wattshed.sources.schemas import BUILDING_DAY, MEASURES
from wattshed.sources.scratch import materialize

IMPUTED_MEASURES = ["electricity_kwh", "natural_gas_kwh", "occupancy_rate"]
READING_COLUMNS = [*BUILDING_DAY, *MEASURES, "is_statistical_outlier"]
CLEANED_COLUMNS = ["record_id", *BUILDING_DAY, *MEASURES]

# Negative electricity is treated as missing rather than zero, and occupancy is capped at 100%.
CORRECTIONS = {
    "electricity_kwh": "if(electricity_kwh < 0, NULL, electricity_kwh)",
    "natural_gas_kwh": "natural_gas_kwh",
    "occupancy_rate": "if(occupancy_rate > 1, 1D, occupancy_rate)",
}

# Scale factor and recommended threshold for the Iglewicz and Hoaglin modified z-score.
MAD_SCALE = 0.6745
OUTLIER_THRESHOLD = 3.5

# A building with more raw rows than this is treated as a skewed key.
SKEW_THRESHOLD_ROWS = 20_000

BUILDING_WINDOW = "OVER (PARTITION BY building_id)"
BUILDING_WEEKDAY_WINDOW = "OVER (PARTITION BY building_id, weekday)"


def deduplicate_readings(raw_df: DataFrame) -> DataFrame:
    """Keep one row per building-day: the lowest ``record_id``, with ties broken by lowest measures, nulls last.

    Spark applies the rank limit both before and after the shuffle, so each task shuffles one row per building-day
    regardless of the number of duplicates. The date comes first because it is the cheaper sort key.
    """
    order_by = ", ".join(f"{name} NULLS LAST" for name in ["record_id", *MEASURES])
    row_number_expr = f"row_number() OVER (PARTITION BY reading_date, building_id ORDER BY {order_by}) AS position"
    return (
        raw_df.selectExpr(*CLEANED_COLUMNS, row_number_expr)
        .filter("position = 1")
        .drop("position")
    )


def deduplicate_and_partition(raw_df: DataFrame, num_partitions: int = 0) -> DataFrame:
    """Apply ``deduplicate_readings`` and partition the result by building.

    When ``num_partitions`` is set (for large inputs), rows are first counted per building to detect skew. Only the
    few skewed buildings then need an extra shuffle by building-day; all other rows are shuffled once.
    """
    if not num_partitions:
        return deduplicate_readings(raw_df).repartition("building_id")
    counts = raw_df.groupBy("building_id").count()
    skewed_keys = F.broadcast(
        materialize(
            counts.filter(F.col("count") > SKEW_THRESHOLD_ROWS).select("building_id")
        )
    )
    non_skewed_df = raw_df.join(skewed_keys, "building_id", "left_anti").select(
        *CLEANED_COLUMNS
    )
    deduped_skewed_df = deduplicate_readings(
        raw_df.join(skewed_keys, "building_id", "left_semi")
    )
    return deduplicate_readings(
        repartition_by_keys(
            non_skewed_df.union(deduped_skewed_df), num_partitions, "building_id"
        )
    )


def delivery() -> Column:
    """Pack a raw row into a struct whose minimum is the row that ``deduplicate_readings`` keeps.

    Partial minimums can be merged, which incremental jobs rely on. Nulls are encoded as NaN, which Spark sorts
    after every number; ``unpack_delivery`` restores them.
    """
    measures = [f"coalesce({name}, double('NaN')) AS {name}" for name in MEASURES]
    return F.expr(f"struct(record_id, {', '.join(measures)})")


def unpack_delivery(rows: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten the ``delivery`` struct into reading columns, converting NaN back to null."""
    measures = [f"nanvl(delivery.{name}, NULL) AS {name}" for name in MEASURES]
    return rows.selectExpr("delivery.record_id", *BUILDING_DAY, *measures, *extra_cols)


def repair_readings(kept: DataFrame) -> DataFrame:
    """Clean leniently, rejecting no rows: impute with the building's weekday median, then its overall median.

    Each imputed measure gets audit columns ``raw_<measure>`` and ``rule_<measure>`` (the rule applied, if any).
    """

    def impute_median(column: str, window: str) -> Column:
        return F.expr(f"coalesce({column}, median({column}) {window})")

    def get_applied_rule(name: str) -> Column:
        return F.expr(f"""CASE WHEN sound_{name} = raw_{name} THEN NULL
                     WHEN sound_{name} IS NOT NULL THEN 'capped'
                     WHEN weekday_{name} IS NOT NULL THEN 'weekday_median'
                     WHEN {name} IS NOT NULL THEN 'building_median'
                     ELSE 'unfilled' END""")

    return (
        _with_weekday(kept.repartition("building_id"))
        .withColumns(
            parse_expressions({f"raw_{name}": name for name in IMPUTED_MEASURES})
        )
        .withColumns(
            parse_expressions(
                {f"sound_{name}": CORRECTIONS[name] for name in IMPUTED_MEASURES}
            )
        )
        .withColumns(
            {
                f"weekday_{name}": impute_median(
                    f"sound_{name}", BUILDING_WEEKDAY_WINDOW
                )
                for name in IMPUTED_MEASURES
            }
        )
        .withColumns(
            {
                name: impute_median(f"weekday_{name}", BUILDING_WINDOW)
                for name in IMPUTED_MEASURES
            }
        )
        .withColumns(
            {f"rule_{name}": get_applied_rule(name) for name in IMPUTED_MEASURES}
        )
        .selectExpr(
            *CLEANED_COLUMNS,
            *[
                f"{prefix}_{name}"
                for name in IMPUTED_MEASURES
                for prefix in ("raw", "rule")
            ],
        )
    )


def clean_readings(raw_df: DataFrame) -> DataFrame:
    """Deduplicate raw readings by building-day and apply lenient cleaning."""
    return repair_readings(deduplicate_readings(raw_df)).selectExpr(*CLEANED_COLUMNS)


def with_registration(rows: DataFrame, buildings: DataFrame) -> DataFrame:
    """Add ``is_registered``: whether the row's ``building_id`` exists in ``buildings``."""
    registered_ids = buildings.selectExpr("building_id", "true AS is_registered")
    return rows.join(registered_ids, "building_id", "left").withColumn(
        "is_registered", F.isnotnull("is_registered")
    )


def key_validation_rules(period: Period) -> dict[str, str]:
    """Return the validation rules for the building and date, keyed by reject reason."""
    return {
        "unregistered_building": "is_registered",
        "date_out_of_range": period.covers("reading_date"),
    }


def raw_measure_rules() -> dict[str, str]:
    """Return the validation rules for measures that are never imputed, keyed by reject reason."""
    sign_rules = {
        f"missing_or_negative_{name}": f"{name} >= 0"
        for name in MEASURES
        if name not in IMPUTED_MEASURES
    }
    return {**sign_rules, "operating_hours_over_24": "operating_hours <= 24"}


def imputed_measure_rules() -> dict[str, str]:
    """Return the validation rules for measures checked after imputation, keyed by reject reason."""
    return {f"missing_or_negative_{name}": f"{name} >= 0" for name in IMPUTED_MEASURES}


def first_failed_rule(rules: Mapping[str, str]) -> Column:
    """Return the name of the first failed rule, or null if all rules pass."""
    when_clauses = " ".join(
        f"WHEN ({rule}) IS NOT TRUE THEN '{reason}'" for reason, rule in rules.items()
    )
    return F.expr(f"CASE {when_clauses} END")


def validate_readings(
    kept: DataFrame, buildings: DataFrame, period: Period
) -> DataFrame:
    """Impute deduplicated readings as in the curated load and add a ``reject_reason`` for invalid rows."""
    reject_reason = first_failed_rule(
        key_validation_rules(period) | raw_measure_rules() | imputed_measure_rules()
    )
    validated_df = _impute_strict(kept, buildings).withColumn(
        "reject_reason", reject_reason
    )
    return validated_df.selectExpr(*kept.columns, "reject_reason")


def validate_and_flag_readings(
    kept: DataFrame, buildings: DataFrame, period: Period
) -> DataFrame:
    """Apply ``validate_readings`` and flag outliers among valid rows. Preserves partitioning by building."""
    flagged_df = flag_outliers(
        validate_readings(kept, buildings, period), among="reject_reason IS NULL"
    )
    return flagged_df.selectExpr(
        *kept.columns, "reject_reason", "is_statistical_outlier"
    )


def curate_readings(
    raw_df: DataFrame, buildings: DataFrame, period: Period, num_partitions: int = 0
) -> DataFrame:
    """Build the curated readings used by all reports and models: one row per valid building-day, with no nulls."""
    # Invalid rows still contribute to the medians. Computing the validity flag early lets Spark prune the
    # underlying measure columns from later steps for reports that do not read them.
    has_valid_measures = F.expr(" AND ".join(raw_measure_rules().values()))
    deduped_df = deduplicate_and_partition(raw_df, num_partitions).withColumn(
        "is_sound", has_valid_measures
    )
    rules = [
        "is_sound",
        *key_validation_rules(period).values(),
        *imputed_measure_rules().values(),
    ]
    valid_df = _impute_strict(deduped_df, buildings).filter(" AND ".join(rules))
    return flag_outliers(valid_df).selectExpr(*READING_COLUMNS)


def flag_outliers(
    readings: DataFrame, threshold: float = OUTLIER_THRESHOLD, among: str = "true"
) -> DataFrame:
    """Add the per-building electricity median and MAD, the modified z-score and ``is_statistical_outlier``.

    Medians are used because the outliers themselves would inflate a mean and standard deviation.
    Rows that do not match the ``among`` predicate are excluded from the statistics and never flagged.
    """
    value = f"if({among}, electricity_kwh, NULL)"
    score = f"if(mad_kwh = 0 AND {value} IS NOT NULL, 0D, try_divide({MAD_SCALE}D * ({value} - median_kwh), mad_kwh))"
    return (
        readings.withColumn("median_kwh", F.expr(f"median({value}) {BUILDING_WINDOW}"))
        .withColumn(
            "mad_kwh", F.expr(f"median(abs({value} - median_kwh)) {BUILDING_WINDOW}")
        )
        .withColumn("modified_zscore", F.expr(score))
        .withColumn(
            "is_statistical_outlier",
            F.expr(f"(abs(modified_zscore) > {float(threshold)}D) IS TRUE"),
        )
    )


def impute_temperatures(weather: DataFrame) -> DataFrame:
    """Impute null temperatures with the city's day-of-year mean, falling back to its overall mean after that step.

    The means are joined back because a window would leave the weather partitioned by city alone, and a downstream
    join would then send all readings for a large city to one task.
    """
    daily_df = weather.withColumn("day_of_year", F.dayofyear("weather_date"))
    means = daily_df.groupBy("city", "day_of_year").agg(
        F.avg("temperature_f").alias("normal"), F.count("*").alias("n")
    )
    city_window = "OVER (PARTITION BY city)"
    city_mean = f"sum(n * normal) {city_window} / sum(if(normal IS NULL, NULL, n)) {city_window}"
    fill_values = means.selectExpr(
        "city", "day_of_year", f"coalesce(normal, {city_mean}) AS fill"
    )
    return (
        daily_df.join(
            fill_values.repartition("city", "day_of_year"),
            ["city", "day_of_year"],
            "left",
        )
        .withColumn("temperature_f", F.coalesce("temperature_f", "fill"))
        .select(*weather.columns)
    )


def _impute_strict(kept: DataFrame, buildings: DataFrame) -> DataFrame:
    """Impute with the weekday median only. Unlike lenient cleaning, the median excludes out-of-range occupancy."""
    valid_exprs = CORRECTIONS | {
        "occupancy_rate": "if(occupancy_rate >= 0 AND occupancy_rate <= 1, occupancy_rate, NULL)"
    }
    impute_exprs = {
        name: f"coalesce({sql}, median({valid_exprs[name]}) {BUILDING_WEEKDAY_WINDOW})"
        for name, sql in CORRECTIONS.items()
    }
    return with_registration(
        _with_weekday(kept).withColumns(parse_expressions(impute_exprs)), buildings
    )


def _with_weekday(kept: DataFrame) -> DataFrame:
    return kept.withColumn("weekday", F.weekday("reading_date"))
