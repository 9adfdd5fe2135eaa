"""Streaming jobs must produce the same tables regardless of input order, batch boundaries or restarts."""

import re
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_same_rows
from tests.portfolios import (
    make_edge_case_tables,
    building,
    day,
    make_reading,
    make_tariff,
    ticket,
    write_rows,
)
from wattshed.cli import STREAM_JOBS
from wattshed.plans import restatement
from wattshed.portfolio import Portfolio
from wattshed.session import run_concurrently
from wattshed.sources.warehouse import Warehouse
from wattshed.streaming.alerts import SpikeAlerts, TicketPriorLoad
from wattshed.streaming.readings import QualityMonitor, ReadingIngest
from wattshed.streaming.totals import DailyCityCarbon, DemandChargeTracker

FEEDS = ["fact_energy", "fact_maintenance"]


def write_delivery(feed_dir, delivery_id, **tables):
    for name in FEEDS:
        write_rows(
            feed_dir / name / f"delivery-{delivery_id}.parquet",
            name,
            tables.get(name, []),
        )


def crash(*_):
    raise RuntimeError("simulated crash")


@pytest.mark.parametrize("job_type", STREAM_JOBS.values(), ids=STREAM_JOBS)
def test_out_of_order_batches_with_crash_recovery_match_single_batch(
    spark, awkward_dir, tmp_path, monkeypatch, job_type
):
    tables = make_edge_case_tables()
    portfolio = Portfolio(spark, awkward_dir)

    def make_job(name):
        return job_type(
            portfolio,
            Warehouse(spark, f"{tmp_path}/{name}-out"),
            str(tmp_path / name),
            files_per_batch=1,
        )

    def run_single_batch():
        write_delivery(tmp_path / "whole", 0, **tables)
        make_job("whole").drain()
        return make_job("whole").result().collect()

    def run_batches_with_crash():
        for delivery_id in range(3):
            write_delivery(
                tmp_path / "parts",
                delivery_id,
                **{name: tables[name][delivery_id::3] for name in FEEDS},
            )
        failing_job = make_job("parts")
        original_apply = failing_job.apply
        # Crash after the second batch is written but before it is committed to the checkpoint.
        monkeypatch.setattr(
            failing_job,
            "apply",
            lambda batch_df, batch_id: (
                original_apply(batch_df, batch_id),
                batch_id == 1 and crash(),
            ),
        )
        with pytest.raises(StreamingQueryException, match="simulated crash"):
            failing_job.drain()
        make_job("parts").drain()
        return make_job("parts").result().collect()

    expected, actual = run_concurrently(spark, run_single_batch, run_batches_with_crash)
    assert expected
    assert_same_rows(actual, expected, tolerance=0)


def test_late_record_with_lower_id_replaces_stored_reading(
    spark, make_dir, warehouse, tmp_path
):
    job = ReadingIngest(
        Portfolio(spark, make_dir(dim_building=[building("A")])),
        warehouse,
        str(tmp_path),
    )
    write_delivery(
        tmp_path,
        0,
        fact_energy=[make_reading("A", day(0), record_id=9), make_reading("B", day(0))],
    )
    job.drain()
    write_delivery(
        tmp_path,
        1,
        fact_energy=[
            make_reading("A", day(0), -5.0, occupancy_rate=1.2),
            make_reading("A", date(2031, 1, 1)),
        ],
    )
    job.drain()
    stored_df = job.result().select(
        "record_id", "electricity_kwh", "occupancy_rate", "deliveries"
    )
    assert stored_df.collect() == [(1, None, 1.0, 2)]
    reasons = sorted(row.reject_reason for row in job.quarantine().collect())
    assert reasons == ["date_out_of_range", "unregistered_building"]


def test_city_total_is_removed_when_its_only_reading_becomes_invalid(
    spark, make_dir, warehouse, tmp_path
):
    job = DailyCityCarbon(
        Portfolio(spark, make_dir(dim_building=[building("A")])),
        warehouse,
        str(tmp_path),
    )
    write_delivery(
        tmp_path,
        0,
        fact_energy=[
            make_reading("A", day(0), record_id=9),
            make_reading("A", day(1), 1e15, record_id=9),
        ],
    )
    job.drain()
    assert job.result().count() == 2
    write_delivery(
        tmp_path,
        1,
        fact_energy=[make_reading("A", day(0), None), make_reading("A", day(1), 0.1)],
    )
    job.drain()
    assert job.result().collect() == [("Northby", day(1), 1, 10.1, None)]


def test_single_row_can_fail_multiple_quality_checks(
    spark, make_dir, warehouse, tmp_path
):
    job = QualityMonitor(
        Portfolio(spark, make_dir(dim_building=[building("A")])),
        warehouse,
        str(tmp_path),
    )
    on_time_reading = make_reading("A", day(0))
    invalid_fields = {
        "natural_gas_kwh": None,
        "occupancy_rate": 2.0,
        "received_at": on_time_reading["received_at"],
    }
    write_delivery(
        tmp_path,
        0,
        fact_energy=[
            on_time_reading,
            on_time_reading,
            make_reading("B", date(1970, 1, 1), -1.0, **invalid_fields),
        ],
    )
    job.drain()
    assert job.result().collect() == [(day(1), 3, 1, 1, 1, 1, 1, 1)]


def test_redelivered_reading_can_raise_but_not_lower_monthly_peak(
    spark, make_dir, warehouse, tmp_path
):
    january = date(2023, 1, 1)
    portfolio = Portfolio(
        spark,
        make_dir(
            dim_building=[building("A")], fact_energy_cost=[make_tariff("A", january)]
        ),
    )
    job = DemandChargeTracker(portfolio, warehouse, str(tmp_path))
    for delivery_id, peaks in enumerate(
        [{0: 20.0, 5: 80.0}, {0: 80.0, 5: 10.0, 6: -1.0}]
    ):
        write_delivery(
            tmp_path,
            delivery_id,
            fact_energy=[
                make_reading("A", day(n), peak_demand_kw=kw) for n, kw in peaks.items()
            ],
        )
        job.drain()
    assert job.result().collect() == [("A", january, 80.0, day(0), 2, 800.0)]


def test_spike_alerts_deduplicate_by_day_and_keep_baseline_across_restarts(
    spark, make_dir, empty_dir, warehouse, tmp_path
):
    history = [
        make_reading("A", day(n), value) for n, value in enumerate([90.0, 100.0, 110.0])
    ]
    history_dir = make_dir(dim_building=[building("A")], fact_energy=history)
    spike_day = date(2024, 1, 9)
    non_alerting_readings = [
        make_reading("A", date(2024, 1, 8), 135.0),
        make_reading("A", date(2024, 2, 1), 900.0),
    ]
    for delivery_id, (data_dir, load) in enumerate(
        [(history_dir, 140.0), (empty_dir, 150.0)]
    ):
        write_delivery(
            tmp_path,
            delivery_id,
            fact_energy=[make_reading("A", spike_day, load), *non_alerting_readings],
        )
        job = SpikeAlerts(Portfolio(spark, data_dir), warehouse, str(tmp_path))
        job.drain()
    assert job.result().collect() == [("A", spike_day, 150.0, 100.0, 5.0)]


def test_late_arriving_readings_update_ticket(spark, empty_dir, warehouse, tmp_path):
    job = TicketPriorLoad(Portfolio(spark, empty_dir), warehouse, str(tmp_path))
    write_delivery(tmp_path, 0, fact_maintenance=[ticket(1, "A", day(0))])
    job.drain()
    assert job.result().collect() == [(1, "A", day(0), 0, None, None)]
    loads = {-8: 900.0, -7: 5.0, 0: 5.0, 1: 900.0}
    write_delivery(
        tmp_path,
        1,
        fact_energy=[
            make_reading("A", day(offset), value) for offset, value in loads.items()
        ],
    )
    job.drain()
    assert job.result().collect() == [(1, "A", day(0), 2, 5.0, day(-7))]


def test_restatement_counts_late_days_and_is_idempotent(
    spark, make_dir, warehouse, output_dir
):
    january = date(2023, 1, 1)
    late_arrival = {"received_at": datetime(2024, 1, 2)}
    rows = [make_reading("A", day(n), record_id=5) for n in range(3)]
    rows += [
        make_reading("A", day(0), 150.0, **late_arrival),
        make_reading("A", day(1), operating_hours=25.0, **late_arrival),
    ]
    rows += [
        make_reading("A", day(3), 40.0, peak_demand_kw=30.0, **late_arrival),
        make_reading("A", date(2024, 1, 1)),
    ]
    data_dir = make_dir(
        fact_energy=rows,
        dim_building=[building("A")],
        fact_energy_cost=[make_tariff("A", january)],
    )
    for _ in range(2):
        report_df = restatement.late_data_restatement(spark, data_dir, output_dir)
        assert_same_rows(
            report_df.collect(),
            [("A", january, 1, 1, 1, 330.0, 320.0, None, None, 231.5, 330.5)],
        )
    assert not warehouse.superseded("closes/*/monthly_figures")
    assert Portfolio(spark, output_dir).readings.count() == 4
