"""Tests for physical plans with automatic broadcast joins disabled to simulate large tables."""

import re

import pytest
from wattshed.plans import cost, explanations, load_patterns


@pytest.fixture(scope="module")
def session(spark):
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return no_broadcast_session


def get_shuffle_keys(df):
    """Return the hash partitioning keys of each shuffle, in reverse execution order."""
    plan = re.sub(r"#\d+", "", df._jdf.queryExecution().executedPlan().toString())
    return re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)


@pytest.mark.parametrize(
    "plan",
    [
        cost.daily_analysis_table,
        load_patterns.degree_day_response,
        explanations.weather_normalised_usage,
    ],
)
def test_weather_join_shuffles_on_both_city_and_date(session, awkward_dir, plan):
    assert get_shuffle_keys(plan(session, awkward_dir)).count("city, reading_date") == 2
