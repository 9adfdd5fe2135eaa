"""Tests for measures and reports against hand-calculated results on a small portfolio."""

from datetime import date
from itertools import product

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.portfolios import (
    building,
    day,
    make_emission_factor,
    make_reading,
    make_tariff,
    ticket,
    weather,
    write_tables,
)
from wattshed.operators import anomalies
from wattshed.operators.measures import evaluate_measures
from wattshed.operators.tables import create_summary_df
from wattshed.plans import (
    carbon,
    consumption,
    cost,
    dashboards,
    drilldown,
    explanations,
    extracts,
    load_patterns,
    scenarios,
)
from wattshed.portfolio import Portfolio
from wattshed.session import map_concurrently
from wattshed.slicers import Slicers


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("by_hand"),
        dim_building=[
            building("A"),
            building("IDLE", floor_area_sqft=3000.0),
            building("B", city="Süd"),
        ],
        fact_energy=[
            make_reading(
                "A", date(2023, 1, 10), 90.0, peak_demand_kw=50.0, renewable_kwh=40.0
            ),
            make_reading("A", date(2023, 1, 20), 90.0, peak_demand_kw=30.0),
            make_reading("A", date(2023, 3, 5), 190.0),
            make_reading("A", date(2024, 1, 10), 290.0),
            make_reading("B", date(2023, 1, 10), 90.0),
        ],
        fact_energy_cost=[make_tariff("A", date(2023, 1, 1))],
        dim_emission_factor=[
            make_emission_factor("Grid Electricity", 0.5, date(2023, 1, 1)),
            make_emission_factor("Natural Gas", 0.2, date(2023, 1, 1)),
        ],
    )


@pytest.fixture
def portfolio(spark, data_dir):
    return Portfolio(spark, data_dir)


def test_demand_charge_is_billed_once_on_peak_in_date_range(portfolio):
    cost_measures = ["energy_cost", "demand_cost", "total_cost"]
    assert_same_rows(
        evaluate_measures(portfolio, cost_measures).collect(), [(19.0, 500.0, 519.0)]
    )
    late_january = Slicers(first_date=date(2023, 1, 15), last_date=date(2023, 1, 20))
    assert_same_rows(
        evaluate_measures(portfolio, cost_measures, slicers=late_january).collect(),
        [(9.5, 300.0, 309.5)],
    )


@pytest.mark.parametrize(
    ("slicers", "kwh", "area"),
    [
        (Slicers(), 800, 5000),
        (Slicers(cities=["Northby"]), 700, 4000),
        (Slicers(cities=["Northby"], years=[2024]), 300, 4000),
        (Slicers(building_ids=["B"], building_types=["Office"]), 100, 1000),
    ],
)
def test_intensity_divides_by_area_of_all_selected_buildings(
    portfolio, slicers, kwh, area
):
    result_df = evaluate_measures(
        portfolio, ["total_energy_kwh", "energy_intensity"], slicers=slicers
    )
    assert_same_rows(result_df.collect(), [(float(kwh), kwh / area)])


def test_carbon_by_source_sums_to_total_with_zero_solar_emissions(portfolio):
    names = [
        "electricity_carbon_kg",
        "gas_carbon_kg",
        "total_carbon_kg",
        "avoided_carbon_kg",
    ]
    assert_same_rows(
        evaluate_measures(portfolio, names).collect(), [(210.0, 8.0, 218.0, 20.0)]
    )


def test_days_with_readings_counts_distinct_dates(portfolio):
    day_counts_df = evaluate_measures(
        portfolio, ["days_with_readings"], ["city"], subtotals=True
    )
    assert dict(day_counts_df.collect()) == {"Northby": 4, "Süd": 1, None: 4}


def test_growth_baseline_ignores_year_slicer_and_is_null_for_missing_period(portfolio):
    names = ["yoy_growth", "mom_growth"]
    assert evaluate_measures(
        portfolio, names, ["month_start"], Slicers(years=[2024], building_ids=["A"])
    ).collect() == [(date(2024, 1, 1), 0.5, None)]
    assert {
        row.mom_growth
        for row in evaluate_measures(portfolio, names, ["month_start"]).collect()
    } == {None}


@pytest.mark.parametrize(
    ("name", "by", "slicers", "subtotals", "expected"),
    [
        ("yoy_growth", ["city"], Slicers(years=[2024]), False, [("Northby", -0.25)]),
        ("yoy_growth", [], Slicers(years=[2024]), False, [(-0.4,)]),
        (
            "yoy_growth",
            [],
            Slicers(first_date=date(2024, 1, 5), last_date=date(2024, 1, 15)),
            False,
            [(0.5,)],
        ),
        (
            "yoy_growth",
            ["calendar_year"],
            Slicers(years=[2024]),
            True,
            [(2024, -0.4), (None, -0.4)],
        ),
        (
            "yoy_growth",
            ["reading_date"],
            Slicers(years=[2024]),
            False,
            [(date(2024, 1, 10), 0.5)],
        ),
        (
            "mom_growth",
            [],
            Slicers(first_date=date(2023, 2, 15), last_date=date(2023, 3, 5)),
            False,
            [(1.0,)],
        ),
        ("yoy_growth", [], Slicers(), False, [(None,)]),
    ],
)
def test_growth_compares_selected_dates_with_prior_period(
    portfolio, name, by, slicers, subtotals, expected
):
    assert_same_rows(
        evaluate_measures(portfolio, [name], by, slicers, subtotals).collect(), expected
    )


@pytest.mark.parametrize(
    "names", [["demand_cost"], ["demand_cost", "yoy_growth", "avg_daily_kwh"]]
)
def test_demand_charge_total_is_consistent_across_groupings(spark, portfolio, names):
    def collect_demand_charges(grouping):
        key, subtotals = grouping
        rows = (
            evaluate_measures(portfolio, names, [key], subtotals=subtotals)
            .filter("demand_cost > 0")
            .collect()
        )
        return {row[key]: row.demand_cost for row in rows}

    peak_periods = {
        "reading_date": day(8),
        "week_start": day(7),
        "month_start": date(2023, 1, 1),
        "calendar_year": 2023,
    }
    for (key, subtotals), actual in map_concurrently(
        spark, collect_demand_charges, product(peak_periods, [False, True])
    ).items():
        assert actual == {peak_periods[key]: 500.0} | (
            {None: 500.0} if subtotals else {}
        )


def test_anomaly_measures_support_custom_grouping_keys(spark, portfolio):
    flags_df = create_summary_df(
        spark,
        [("A", day(8), True)],
        "building_id string, reading_date date, anomaly_flag boolean",
    )
    result_df = evaluate_measures(
        portfolio, ["anomaly_days", "anomaly_rate"], ["city"], flags=flags_df
    )
    assert_same_rows(result_df.collect(), [("Northby", 1, 0.25), ("Süd", 0, 0.0)])


def test_rankings_trends_and_visuals_apply_slicers(spark, data_dir):
    south = Slicers(cities=["Süd"])
    january = Slicers(first_date=day(10), last_date=day(20))
    assert [
        row[-1]
        for row in consumption.top_consumers(spark, data_dir, slicers=south).collect()
    ] == [100]
    assert consumption.peak_demand_ranking(
        spark, data_dir, slicers=january
    ).collect() == [("A", 30.0, 1)]
    assert (
        cost.top_cost_buildings(spark, data_dir, slicers=january).first().total_cost
        == 309.5
    )
    assert [
        row.total_co2e_kg
        for row in carbon.carbon_by_source(spark, data_dir, south).collect()
    ] == [45, 2]
    assert load_patterns.city_seasonality(spark, data_dir, south).collect() == [
        ("Süd", 1, 100.0, 0.0)
    ]
    assert extracts.dashboard_visual(
        spark, data_dir, "top_cost", january
    ).collect() == [("A", 309.5, 1)]


def test_savings_and_drilldown_support_custom_grouping_keys(spark, data_dir):
    yearly_savings_df = scenarios.savings_scenario(
        spark, data_dir, by=["calendar_year"]
    ).select("calendar_year", "saved_kwh")
    assert_same_rows(
        yearly_savings_df.collect(), [("2023", 50.0), ("2024", 30.0), ("(all)", 80.0)]
    )
    totals_df = drilldown.calendar_drilldown_table(
        spark, data_dir, "city", Slicers(years=[2024])
    ).filter("grain = 'total'")
    expected = [
        ("Northby", date(2024, 12, 31), 0.075, -0.25),
        ("(all)", date(2024, 12, 31), 0.06, -0.4),
    ]
    assert_same_rows(
        totals_df.select(
            "city", "period_end", "energy_intensity", "yoy_growth"
        ).collect(),
        expected,
    )


def test_executive_kpis_and_scorecard_match_expected_values(spark, data_dir):
    kpis_df = dashboards.executive_kpis(spark, data_dir).filter(
        "city_slicer = 'Northby'"
    )
    expected_kpis = [
        ("2023", "Northby", 400.0, 171.0, 519.0, 0.1, 40 / 370, None),
        ("2024", "Northby", 300.0, None, None, 0.075, 0.0, -0.25),
        ("(all)", "Northby", 700.0, 171.0, 519.0, 0.175, 40 / 660, None),
    ]
    assert_same_rows(kpis_df.collect(), expected_kpis)
    expected_scorecard = [
        ("A", 700.0, 1, 171.0, 0.7, 0.171, 40 / 660, 40 / 750, 20.0),
        ("B", 100.0, 2, 47.0, 0.1, 0.047, 0.0, 40 / 750, 0.0),
    ]
    assert_same_rows(
        dashboards.building_scorecard(spark, data_dir).collect(), expected_scorecard
    )


def test_revised_emission_factor_applies_from_effective_date(spark, make_dir):
    january = date(2023, 1, 1)
    grid = "Grid Electricity"
    factors = [
        make_emission_factor(grid, 0.5, january),
        make_emission_factor(grid, 0.3, day(1)),
        make_emission_factor("Natural Gas", 0.2, january),
    ]
    readings = [make_reading("A", day(n)) for n in range(3)]
    input_dir = make_dir(
        dim_building=[building("A")], fact_energy=readings, dim_emission_factor=factors
    )
    assert_same_rows(
        carbon.carbon_effective_dated(spark, input_dir).collect(),
        [("A", 2023, 156.0, 116.0, 2)],
    )


def test_carbon_change_attribution_matches_expected_values(spark, make_dir):
    prior_year = date(2022, 1, 1)
    current_year = date(2023, 1, 1)
    grid, gas = "Grid Electricity", "Natural Gas"
    input_dir = make_dir(
        dim_building=[
            building(building_id) for building_id in ("STAYS", "LEAVES", "JOINS")
        ],
        fact_energy=[
            make_reading("STAYS", prior_year),
            make_reading(
                "STAYS", current_year, 120.0, renewable_kwh=30.0, natural_gas_kwh=20.0
            ),
            make_reading("LEAVES", prior_year, 50.0),
            make_reading("JOINS", current_year, 10.0),
        ],
        dim_emission_factor=[
            make_emission_factor(grid, 0.5, prior_year),
            make_emission_factor(grid, 0.4, current_year),
        ]
        + [make_emission_factor(gas, 0.2, year) for year in (prior_year, current_year)],
    )
    expected_attribution = (2023, 79.0, 6.0, -27.0, 10.0, -15.0, 2.0, -9.0, 46.0)
    actual = explanations.carbon_change_attribution(spark, input_dir).collect()
    assert_same_rows(
        actual, [("Northby", *expected_attribution), ("(all)", *expected_attribution)]
    )


def test_normalised_usage_matches_numpy_fit_per_building(spark, make_dir):
    rng = np.random.default_rng(3)
    dates = [day(n, date(2020, 12, 1)) for n in range(500)]
    temperatures = rng.uniform(20, 100, 500)
    years = np.array([reading_date.year for reading_date in dates])
    heating = np.maximum(65 - temperatures, 0)
    cooling = np.maximum(temperatures - 65, 0)
    occupancies = {
        "VARIED": rng.uniform(0, 1, 500),
        "CONSTANT": np.full(500, 0.3),
        "DEPENDENT": heating / 50,
    }
    loads = (
        200
        + 3 * heating
        + 5 * cooling
        + 80 * occupancies["VARIED"]
        + rng.normal(0, 10, 500)
    )
    input_dir = make_dir(
        dim_building=[building(building_id) for building_id in occupancies],
        fact_weather=[
            weather("Northby", *observation) for observation in zip(dates, temperatures)
        ],
        fact_energy=[
            make_reading(
                building_id,
                reading_date,
                load,
                natural_gas_kwh=0.0,
                occupancy_rate=rate,
            )
            for building_id, rates in occupancies.items()
            for reading_date, load, rate in zip(dates, loads, rates)
        ],
    )
    actual_kwh = loads[years == 2022].sum()
    expected = [("DEPENDENT", 2022, 2021, 365, 104, actual_kwh, None, None)]
    for building_id in ("VARIED", "CONSTANT"):
        features = np.column_stack(
            [np.ones(500), heating, cooling, occupancies[building_id]]
        )
        predicted_kwh = (
            features[years == 2022]
            @ np.linalg.lstsq(features[years == 2021], loads[years == 2021])[0]
        ).sum()
        expected.append(
            (
                building_id,
                2022,
                2021,
                365,
                104,
                actual_kwh,
                predicted_kwh,
                actual_kwh / predicted_kwh,
            )
        )
    assert_same_rows(
        explanations.weather_normalised_usage(spark, input_dir).collect(), expected
    )


@pytest.mark.parametrize(
    ("names", "by"), [(["profit"], []), (["readings"], ["colour"])]
)
def test_rejects_unknown_measure_or_grouping_key(portfolio, names, by):
    with pytest.raises(ValueError):
        evaluate_measures(portfolio, names, by)


def test_savings_scenario_scales_totals_and_rejects_out_of_range_parameters(
    spark, data_dir
):
    totals_df = scenarios.savings_scenario(
        spark, data_dir, reduction=0.3, renewable_increase=0.2
    ).filter("city = '(all)'")
    assert_same_rows(
        totals_df.collect(), [("(all)", 800.0, 240.0, 560.0, 155.7, 65.4, None)]
    )
    for invalid_params in (
        {"reduction": 0.31},
        {"reduction": -0.01},
        {"renewable_increase": 0.21},
    ):
        with pytest.raises(ValueError):
            scenarios.savings_scenario(spark, data_dir, **invalid_params)


def test_reporting_period_uses_session_config(spark, data_dir):
    session = spark.newSession()
    session.conf.set("spark.wattshed.periodEnd", "2023-01-31")
    session.conf.set("spark.wattshed.testStart", "2023-01-01")
    assert Portfolio(session, data_dir).readings.count() == 3


def test_temperature_response_matches_numpy_polyfit(spark, make_dir):
    rng = np.random.default_rng(2)
    temperatures = rng.uniform(20, 100, 200).round()
    loads = 500 + 0.4 * (temperatures - 58) ** 2 + rng.normal(0, 20, 200)
    input_dir = make_dir(
        dim_building=[building("A")],
        fact_energy=[
            make_reading("A", day(n), load, natural_gas_kwh=0.0)
            for n, load in enumerate(loads)
        ],
        fact_weather=[
            weather("Northby", day(n), temperature)
            for n, temperature in enumerate(temperatures)
        ],
    )
    coefficients = np.polyfit(temperatures, loads, 2)
    grid = np.linspace(temperatures.min(), temperatures.max(), 200)
    expected_stats = (
        200,
        np.corrcoef(temperatures, loads)[0, 1],
        *coefficients,
        grid[np.polyval(coefficients, grid).argmin()],
    )
    actual = load_patterns.temperature_response_fit(spark, input_dir).collect()
    assert_same_rows(actual, [("Office", *expected_stats), ("(all)", *expected_stats)])


def make_single_flag_df(spark):
    schema = "building_id string, reading_date date, electricity_kwh double, elec_zscore double, anomaly_flag boolean"
    return create_summary_df(
        spark, [("A", day(0), 1.0, 4.0, True), ("A", day(1), 1.0, 0.0, False)], schema
    )


def test_matches_tickets_zero_to_seven_days_after_anomaly(spark, make_dir):
    tickets = [
        ticket(1, "A", day(-1)),
        ticket(2, "A", day(0), "emergency"),
        ticket(3, "A", day(7), None),
    ]
    tickets += [ticket(4, "A", day(8)), ticket(5, "B", day(1))]
    matched_df = anomalies.match_maintenance(
        make_single_flag_df(spark),
        Portfolio(spark, make_dir(fact_maintenance=tickets)).tickets,
    )
    assert matched_df.select(
        "tickets", "has_maintenance", "has_emergency"
    ).collect() == [(2, True, False)]


def test_severity_histogram_centres_range_on_single_value(spark):
    bins = (
        anomalies.severity_histogram(make_single_flag_df(spark))
        .orderBy("bin_no")
        .collect()
    )
    assert (bins[0].lower_edge, bins[-1].upper_edge) == (3.5, 4.5)
    assert [row.bin_no for row in bins if row.anomaly_days] == [11]
