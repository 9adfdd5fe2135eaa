"""Builders for small test portfolios. All names, readings and malformed lines are synthetic."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from wattshed.sources.schemas import MEASURES, SCHEMAS

MONDAY = date(2023, 1, 2)


def day(offset: int, start: date = MONDAY) -> date:
    return start + timedelta(days=offset)


def make_reading(
    building_id: str, on: date, electricity: float | None = 100.0, **overrides
) -> dict:
    return {
        "record_id": 1,
        "building_id": building_id,
        "reading_date": on,
        "electricity_kwh": electricity,
        "natural_gas_kwh": 10.0,
        "renewable_kwh": 0.0,
        "peak_demand_kw": 20.0,
        "occupancy_rate": 0.5,
        "operating_hours": 10.0,
        "received_at": datetime.combine(day(1, on), time(3, 0, 0, 123456)),
    } | overrides


def building(building_id: str, **overrides) -> dict:
    return {
        "building_id": building_id,
        "building_name": f"House {building_id}",
        "building_type": "Office",
        "city": "Northby",
        "floor_area_sqft": 1000.0,
        "floors": 2,
        "year_built": 1990,
        "occupancy_capacity": 50,
        "has_solar": False,
    } | overrides


def weather(
    city: str, on: date, temperature: float | None, humidity: float | None = 50.0
) -> dict:
    return dict(
        zip(SCHEMAS["fact_weather"].names, (on, city, temperature, humidity, 0.0, 5.0))
    )


def make_tariff(
    building_id: str,
    month: date,
    electricity_rate: float = 0.1,
    gas_rate: float = 0.05,
    demand_rate: float = 10.0,
) -> dict:
    return dict(
        zip(
            SCHEMAS["fact_energy_cost"].names,
            (month, building_id, electricity_rate, gas_rate, demand_rate),
        )
    )


def make_emission_factor(source: str, value: float, effective_date: date) -> dict:
    return dict(
        zip(SCHEMAS["dim_emission_factor"].names, (source, value, effective_date))
    )


def ticket(
    ticket_id: int,
    building_id: str,
    on: date,
    issue: str | None = "Emergency",
    cost: float | None = 1.0,
) -> dict:
    return dict(
        zip(
            SCHEMAS["fact_maintenance"].names,
            (ticket_id, building_id, on, "Boiler", issue, 1.5, cost),
        )
    )


def label(building_id: str, on: date) -> dict:
    return {"building_id": building_id, "anomaly_date": on}


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table])), path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet, using an empty table for any not provided."""
    for name in SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build portfolio tables covering a wide range of edge cases and data quality issues."""
    rng = random.Random(7)
    dates = [day(offset, date(2022, 11, 1)) for offset in range(540)]
    reading_dates = [on for on in dates if (on.year, on.month) != (2023, 6)]
    buildings = [
        building(
            "BUSY",
            building_name=' Mill, "East"\nwing \\ é ',
            has_solar=True,
            floor_area_sqft=5200.0,
        ),
        building(
            "NOISY",
            building_type="office",
            city="Süd",
            floors=7,
            year_built=2004,
            floor_area_sqft=3100.0,
        ),
        building("NOGAS", building_type="Retail"),
        building(
            "NOSUNDAY",
            building_type="Retail",
            occupancy_capacity=80,
            floor_area_sqft=1700.0,
        ),
        building("STUCK", building_type="School", floor_area_sqft=0.0, floors=0),
        building(
            "VACANT", building_type="Warehouse", floor_area_sqft=None, has_solar=None
        ),
        building("VACANT2", building_type="Warehouse", city="Northby ", year_built=198),
        building("ONEDAY", building_type="Cold store", floor_area_sqft=-5.0),
        building("NEVER_REPORTED", city="Süd"),
    ]

    def generate_reading(building_id: str, on: date, base_kwh: float) -> dict:
        occupancy = round(
            rng.uniform(0, 0.4) if on.weekday() >= 5 else rng.uniform(0.4, 1), 1
        )
        spike_factor = 3 if on.toordinal() % 97 == 0 else 1
        return make_reading(
            building_id,
            on,
            round(
                base_kwh * spike_factor * (0.7 + 0.3 * occupancy + rng.gauss(0, 0.04)),
                2,
            ),
            record_id=rng.randrange(1000),
            natural_gas_kwh=round(rng.uniform(0, base_kwh / 4), 1),
            renewable_kwh=round(rng.uniform(0, base_kwh), 1),
            peak_demand_kw=50.0 * rng.randrange(1, 5),
            occupancy_rate=occupancy,
            operating_hours=float(rng.randrange(6, 25)),
            received_at=datetime.combine(
                day(rng.choice([1, 1, 1, 20, 400]), on), time(23, 59)
            ),
        )

    def corrupt_measures(row: dict) -> dict:
        return row | {
            name: rng.choice([None, None, -1.0, 25.0])
            for name in MEASURES
            if rng.random() < 0.04
        }

    readings = [
        corrupt_measures(generate_reading("BUSY", on, 900) | {"record_id": i % 2})
        for on in reading_dates
        for i in range(5)
    ]
    readings += [
        corrupt_measures(generate_reading("NOISY", on, 400))
        for on in reading_dates
        if rng.random() < 0.9
    ]
    readings += [
        generate_reading("NOGAS", on, 200) | {"natural_gas_kwh": None}
        for on in reading_dates[:40]
    ]
    for on in reading_dates:
        readings.append(
            generate_reading("NOSUNDAY", on, 300)
            | ({"electricity_kwh": None} if on.weekday() == 6 else {})
        )
    readings += [make_reading("STUCK", on, 77.7) for on in reading_dates[300:]]
    for name in ("VACANT", "VACANT2"):
        readings += [
            make_reading(name, on, 0.0, natural_gas_kwh=0.0)
            for on in reading_dates[380:440]
        ]
    readings += [
        make_reading("ONEDAY", date(2024, 2, 29)),
        make_reading("busy", MONDAY),
        make_reading("BUSY", date(1970, 1, 1)),
    ]
    readings += [make_reading("NOISY", date(2038, 1, 19)), *rng.sample(readings, 30)]
    rng.shuffle(readings)

    def generate_temperature(on: date, mean: float) -> float | None:
        seasonal = mean - 25 * math.cos(on.timetuple().tm_yday / 58) + rng.gauss(0, 4)
        return None if rng.random() < 0.05 else round(seasonal, 1)

    building_ids = [row["building_id"] for row in buildings] + ["GHOST"]
    issues = ["Emergency", "Emergency", "emergency", "Emergency ", "Preventive", None]
    quoted_line = '"2","B1","2024-02-29","1","","0","2","0.5","8"'
    lines = ["header", "1,B1,2024-01-31,1.5,,0,-2,0.5,8", quoted_line, "", None, "3;B1"]
    return {
        "dim_building": buildings,
        "fact_energy": readings,
        "fact_weather": [
            weather(
                city,
                on,
                generate_temperature(on, mean),
                rng.choice([None, 104.0, *range(30, 80)]),
            )
            for city, mean in (("Northby", 50), ("Süd", 70), ("Nowhere", 60))
            for on in dates
            if rng.random() < 0.97
        ],
        "dim_emission_factor": [
            make_emission_factor("Grid Electricity", 0.5, date(2019, 6, 1)),
            make_emission_factor("Grid Electricity", 0.44, date(2023, 1, 1)),
            make_emission_factor("Grid Electricity", 0.41, date(2023, 9, 15)),
            make_emission_factor("Grid Electricity", 0.42, date(2024, 1, 1)),
            make_emission_factor("grid electricity", 9.0, date(2022, 1, 1)),
            *[
                make_emission_factor("Natural Gas", 0.2, date(year, 1, 1))
                for year in (2022, 2023, 2024)
            ],
        ],
        "fact_energy_cost": [
            make_tariff(
                name,
                on,
                round(rng.uniform(-0.02, 0.2), 4),
                round(rng.uniform(0.03, 0.05), 4),
            )
            for name in building_ids
            for on in dates
            if on.day == 1 and name != "ONEDAY" and rng.random() < 0.85
        ],
        "fact_maintenance": [
            ticket(
                ticket_id,
                rng.choice([*building_ids, *["BUSY"] * 9]),
                rng.choice(dates),
                rng.choice(issues),
                cost,
            )
            for ticket_id, cost in enumerate(rng.choices([None, -20.0, 300.0], k=400))
        ],
        "anomaly_labels": [
            label(name, on)
            for name in ("BUSY", "BUSY", "NOISY", "GHOST")
            for on in dates
            if on.toordinal() % 97 == 0
        ],
        "meter_file_lines": [
            {
                "line_id": line_no,
                "file_name": "upload.csv",
                "line_no": line_no,
                "line_text": text,
            }
            for line_no, text in enumerate(lines, start=1)
        ],
    }
