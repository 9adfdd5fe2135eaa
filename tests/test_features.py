from datetime import date
from pathlib import Path

import pytest

from tests.portfolios import (
    building,
    day,
    make_reading,
    weather,
    write_rows,
    write_tables,
)
from wattshed.models.regressors import LINEAR, ModelSpec
from wattshed.operators import features
from wattshed.operators.features import DEMAND
from wattshed.plans.training import train_and_compare
from wattshed.portfolio import Portfolio


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write tables where building A's n-th reading (taken every other day) is n and B has insufficient history."""
    return write_tables(
        tmp_path_factory.mktemp("counting"),
        dim_building=[
            building("A", building_type="office"),
            building("B"),
            building("C", building_type="Office "),
        ],
        fact_energy=[make_reading("A", day(2 * n), float(n)) for n in range(33)]
        + [make_reading("B", day(n)) for n in range(30)],
    )


@pytest.fixture(scope="module")
def readings(spark, data_dir):
    return Portfolio(spark, data_dir).pin_readings(DEMAND).readings


def test_stored_features_are_reused_until_source_changes(spark, make_dir, warehouse):
    def make_readings(count):
        dates = [day(n, date(2023, 6, 1)) for n in range(count)] + [date(2024, 1, 1)]
        return [
            make_reading("A", reading_date, float(reading_date.day))
            for reading_date in dates
        ]

    def train_and_count_rows():
        return (
            train_and_compare(
                Portfolio(spark, data_dir), warehouse, DEMAND, [ModelSpec(LINEAR)]
            )
            .first()
            .train_rows
        )

    weather_rows = [
        weather("Northby", row["reading_date"], 50.0) for row in make_readings(50)
    ]
    data_dir = make_dir(
        dim_building=[building("A")],
        fact_energy=make_readings(40),
        fact_weather=weather_rows,
    )
    assert (
        train_and_count_rows() == train_and_count_rows() == 10
        and not warehouse.superseded("features/*")
    )
    write_rows(Path(data_dir, "fact_energy.parquet"), "fact_energy", make_readings(50))
    assert train_and_count_rows() == 20
