from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.portfolios import MONDAY, building, day, make_reading, weather
from wattshed.errors import DataCheckError
from wattshed.operators import cleaning
from wattshed.plans import consumption, quality
from wattshed.portfolio import Portfolio
from wattshed.sources.inputs import RawTables
from wattshed.sources.schemas import BUILDING_DAY, STAR_TABLES


def collect_by_date(df, column):
    return [row[0] for row in df.orderBy("reading_date").select(column).collect()]


def test_deduplication_keeps_lowest_record_id_then_lowest_value_with_nulls_last(
    spark, make_dir
):
    rows = [
        make_reading("A", day(0), 5.0, record_id=2),
        make_reading("A", day(0), 9.0, record_id=1),
        make_reading("A", day(1), None),
        make_reading("A", day(1), 7.0),
        make_reading("A", day(2), 7.0),
        make_reading("A", day(2), -7.0),
    ]
    raw_df = RawTables(spark, make_dir(fact_energy=rows))["fact_energy"]
    assert collect_by_date(
        cleaning.deduplicate_readings(raw_df), "electricity_kwh"
    ) == [9.0, 7.0, -7.0]


def test_min_aggregation_matches_deduplicate_readings(spark, awkward_dir):
    raw_df = RawTables(spark, awkward_dir)["fact_energy"]
    aggregated_df = cleaning.unpack_delivery(
        raw_df.groupBy(*BUILDING_DAY).agg(F.min(cleaning.delivery()).alias("delivery"))
    )
    assert_same_rows(
        aggregated_df.collect(),
        cleaning.deduplicate_readings(raw_df).collect(),
        tolerance=0,
    )


def test_capped_occupancy_is_included_in_median_only_in_lenient_cleaning(
    spark, make_dir
):
    rows = [
        make_reading("A", day(7 * week), occupancy_rate=rate)
        for week, rate in enumerate([0.2, 0.4, 1.3, None])
    ]
    portfolio = Portfolio(
        spark, make_dir(fact_energy=rows, dim_building=[building("A")])
    )
    assert collect_by_date(
        cleaning.clean_readings(portfolio.raw["fact_energy"]), "occupancy_rate"
    ) == [0.2, 0.4, 1.0, 0.4]
    assert collect_by_date(portfolio.readings, "occupancy_rate") == pytest.approx(
        [0.2, 0.4, 1.0, 0.3]
    )


def test_weekday_without_values_is_imputed_when_lenient_and_rejected_when_strict(
    spark, make_dir
):
    rows = [
        make_reading("A", day(offset), value)
        for offset, value in {0: 10.0, 1: 40.0, 2: -1.0, 7: None}.items()
    ]
    data_dir = make_dir(fact_energy=rows, dim_building=[building("A")])
    provenance_df = quality.imputation_provenance(spark, data_dir)
    assert collect_by_date(provenance_df, "fix_rule") == [
        "building_median",
        "weekday_median",
    ]
    # The building median is computed after weekday imputation, so its inputs are 10, 10 and 40.
    assert collect_by_date(provenance_df, "clean_value") == [10.0, 10.0]
    assert collect_by_date(Portfolio(spark, data_dir).readings, "reading_date") == [
        day(0),
        day(1),
        day(7),
    ]


def test_spikes_are_flagged_and_kept_but_stuck_meter_is_not_flagged(spark, make_dir):
    varying_rows = [
        make_reading("A", day(offset), value)
        for offset, value in enumerate([9.0, 10.0, 11.0, 10.5, 500.0])
    ]
    stuck_rows = [
        make_reading("B", day(offset), value)
        for offset, value in enumerate([5.0, 5.0, 5.0, 5.0, 500.0])
    ]
    results = quality.flag_statistical_outliers(
        spark, make_dir(fact_energy=varying_rows + stuck_rows)
    ).collect()
    assert [
        (row.building_id, row.electricity_kwh)
        for row in results
        if row.is_statistical_outlier
    ] == [("A", 500.0)]
    assert {row.modified_zscore for row in results if row.building_id == "B"} == {0.0}


def test_cleaning_is_idempotent(spark, awkward_dir):
    readings_df = quality.clean_energy_readings(spark, awkward_dir)
    weather_df = quality.clean_weather(spark, awkward_dir)
    assert_same_rows(
        cleaning.clean_readings(readings_df).collect(),
        readings_df.collect(),
        tolerance=0,
    )
    assert_same_rows(
        cleaning.impute_temperatures(weather_df).collect(),
        weather_df.collect(),
        tolerance=0,
    )


def test_temperatures_are_imputed_by_day_of_year_then_by_city(
    spark, make_dir, warehouse, output_dir
):
    rows = [
        weather("X", date(2020, 2, 29), 30.0),
        weather("X", date(2020, 3, 1), 90.0),
        weather("X", date(2020, 12, 31), None),
        weather("X", date(2021, 3, 1), None),
        weather("Y", MONDAY, None),
    ]
    imputed_rows = (
        quality.clean_weather(spark, make_dir(fact_weather=rows), output_dir)
        .orderBy("weather_date")
        .collect()
    )
    assert [row.temperature_f for row in imputed_rows] == [30.0, 90.0, 50.0, 30.0, None]
    assert warehouse.read("reports/weather_change_log").first().rows_affected == 3


def test_quality_run_writes_tables_and_reports(
    spark, awkward_dir, warehouse, output_dir
):
    quality.data_quality_run(spark, awkward_dir, output_dir)
    assert set(warehouse.locate("processed/*")) == {
        f"processed/{name}" for name in STAR_TABLES
    }
    row_counts = {
        name: warehouse.read(name).count() for name in warehouse.locate("reports/*")
    }
    assert row_counts == {
        "reports/quality_profile": 11,
        "reports/orphan_counts": 4,
        "reports/cleaning_change_log": 7,
    }
    for name, plan in [
        ("quality_profile", quality.raw_quality_profile),
        ("orphan_counts", quality.referential_integrity),
        ("cleaning_change_log", quality.cleaning_change_log),
    ]:
        assert sorted(warehouse.read(f"reports/{name}").collect()) == sorted(
            plan(spark, awkward_dir).collect()
        )
    assert warehouse.read("processed/fact_energy").columns == [
        *cleaning.CLEANED_COLUMNS,
        "is_statistical_outlier",
    ]


@pytest.mark.parametrize(
    "fault",
    [{"electricity_kwh": -1.0}, {"occupancy_rate": 1.5}, {"natural_gas_kwh": None}],
)
def test_quality_run_writes_nothing_if_cleaned_data_fails_validation(
    spark, make_dir, warehouse, monkeypatch, fault
):
    raw_column_exprs = [f"{name} AS raw_{name}" for name in cleaning.IMPUTED_MEASURES]
    monkeypatch.setattr(
        cleaning, "repair_readings", lambda df: df.selectExpr("*", *raw_column_exprs)
    )
    data_dir = make_dir(
        fact_energy=[make_reading("A", day(0)), make_reading("A", day(1), **fault)]
    )
    with pytest.raises(DataCheckError):
        quality.data_quality_run(spark, data_dir, warehouse.folder.root)
    assert not warehouse.locate("processed/*")


def test_duplicates_are_dropped_before_first_of_two_shuffles(spark, small_dir, capsys):
    consumption.rolling_30_day_average(spark, small_dir).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 2
    pre_shuffle_plan = plan.split("Exchange hashpartitioning")[-1]
    assert "WindowGroupLimit" in pre_shuffle_plan.splitlines()[1]
    assert "received_at" not in plan and "mad_kwh" not in plan
