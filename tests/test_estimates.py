"""Compare sketch-based and sample-based estimates with exact values."""

import math

import numpy as np
import pytest

from tests.compare import run_sql
from wattshed.plans import sketches
from wattshed.plans.statements import expand_subqueries


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_exact_sql(sql, data_dir):
    return run_sql(expand_subqueries(sql), data_dir)[1]


def test_outlier_bounds_use_approximate_medians(spark, data_dir):
    sql = "SELECT building_id, list(electricity_kwh) FROM fact_energy WHERE electricity_kwh >= 0 GROUP BY 1"
    values_by_building = dict(run_exact_sql(sql, data_dir))
    for row in sketches.approx_outlier_bounds(spark, data_dir).collect():
        values = np.array(values_by_building.pop(row.building_id))
        assert row.value_count == len(values)
        for population, estimate in (
            (values, row.median_kwh),
            (abs(values - row.median_kwh), row.mad_kwh),
        ):
            assert (population < estimate).mean() <= 0.51 and (
                population > estimate
            ).mean() <= 0.51
        margin = 3.5 * row.mad_kwh / 0.6745
        expected_bounds = (
            pytest.approx((row.median_kwh - margin, row.median_kwh + margin))
            if margin
            else (None, None)
        )
        assert (row.lower_kwh, row.upper_kwh) == expected_bounds
    assert not values_by_building


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    sql = """SELECT coalesce(strftime(received_at, '%Y-%m'), '(all)'), count(*), count(DISTINCT building_id),
                    count(DISTINCT (building_id, reading_date))
             FROM fact_energy GROUP BY ROLLUP (strftime(received_at, '%Y-%m'))"""
    estimated_rows = sorted(sketches.approx_feed_cardinality(spark, data_dir).collect())
    exact_rows = sorted(run_exact_sql(sql, data_dir))
    for estimate, exact in zip(estimated_rows, exact_rows, strict=True):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)
