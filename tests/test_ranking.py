import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wattshed.operators.ranking import (
    exact_quantiles,
    top_buildings,
    uniform_sample,
    with_rank,
)
from wattshed.operators.tables import create_summary_df

FRACTIONS = [0.0, 0.0012, 0.25, 0.5, 0.99, 1.0]
VALUES = st.lists(
    st.floats(-1e9, 1e9) | st.sampled_from([0.0, -0.0, 1.0, 1.00001]),
    min_size=1,
    max_size=60,
)
few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


@few_examples
@given(values=VALUES)
@example(values=[5.0] * 40 + [5.000001, -3.0])
def test_exact_quantiles_match_numpy(spark, values):
    df = create_summary_df(
        spark, [(value,) for value in [*values, None]], "x double"
    ).repartition(3)
    actual = dict(exact_quantiles(df, "x", FRACTIONS).collect())
    assert [actual[fraction] for fraction in FRACTIONS] == pytest.approx(
        np.quantile(values, FRACTIONS), abs=1e-6
    )


@few_examples
@given(values=VALUES)
def test_rank_is_one_plus_count_of_lower_values(spark, values):
    df = create_summary_df(
        spark, [(value,) for value in values], "x double"
    ).repartition(3)
    ranked = with_rank(df, F.col("x"), "rank").collect()
    assert sorted(ranked) == sorted(
        (value, 1 + sum(other < value for other in values)) for value in values
    )


def test_exact_quantiles_handle_skewed_groups(spark):
    rng = np.random.default_rng(1)
    groups = {
        "hot": rng.lognormal(size=20_000).round(3),
        "pair": np.array([1.0, 900.0]),
        "one": np.array([-2.0]),
    }
    rows = [
        (name, value) for name, values in groups.items() for value in values.tolist()
    ]
    df = create_summary_df(spark, rows, "name string, x double")
    actual = exact_quantiles(df, "x", FRACTIONS, by=["name"]).collect()
    assert len(actual) == len(groups) * len(FRACTIONS)
    for name, fraction, quantile in actual:
        assert quantile == pytest.approx(np.quantile(groups[name], fraction), rel=1e-12)


def test_top_buildings_breaks_ties_by_id_and_sorts_nulls_last(spark):
    df = create_summary_df(
        spark,
        [("C", 1.0), ("A", None), ("B", 1.0), ("D", 2.0)],
        "building_id string, x double",
    )
    assert sorted(top_buildings(df, "x", 3).collect()) == [
        (1, "D", 2.0),
        (2, "B", 1.0),
        (3, "C", 1.0),
    ]


def test_uniform_sample_selects_lowest_hashes_regardless_of_partitioning(spark):
    df = spark.range(50_000)
    expected = {
        row.id for row in df.orderBy(F.xxhash64(F.lit(3), "id")).limit(500).collect()
    }
    for input_df in (df, df.repartition(13)):
        assert {
            row.id for row in uniform_sample(input_df, 500, ["id"], seed=3).collect()
        } == expected


def test_uniform_sample_keeps_all_rows_of_group_below_sample_size(spark):
    df = spark.range(20_000).withColumn("is_small", F.col("id") < 7)
    sample_df = uniform_sample(df, 100, ["id"], seed=3, by=["is_small"])
    assert dict(sample_df.groupBy("is_small").count().collect()) == {
        True: 7,
        False: 100,
    }
