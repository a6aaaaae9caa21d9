"""Tests for text, date and weighted-statistics column expressions."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from lumigrid.functions import text
from lumigrid.functions.aggregates import weighted_mean, weighted_stddev
from lumigrid.functions.dates import week_start
from lumigrid.functions.numeric import finite_or_zero
from tests.comparing import evaluate_expression, make_df
from tests.toy_data import INF, MONDAY, NAN


def test_parse_unsigned_int_accepts_only_ascii_digits(spark):
    valid = {"7": 7, "007": 7, "9" * 18: 10**18 - 1}
    invalid = ["", "+7", "-7", "1e+06", "7.0", "7\n", " 7", "٧", "9" * 19, None]
    actual = evaluate_expression(
        spark, text.parse_unsigned_int(F.col("value")), [*valid, *invalid]
    )
    assert actual == [*valid.values(), *[None] * len(invalid)]


def test_file_number_ignores_parent_directories(spark):
    paths = [
        "a_1/run_00029_S1.h5",
        "a_1/small_s2_17.sim.h5",
        "a.b/large_s1_41_42.h5",
        "7",
        "",
    ]
    assert evaluate_expression(spark, text.file_number(F.col("value")), paths) == [
        29,
        None,
        None,
        None,
        None,
    ]
    assert evaluate_expression(spark, text.file_number(F.col("value"), -1), paths) == [
        None,
        None,
        42,
        7,
        None,
    ]


def test_parse_point_requires_three_numbers_before_extension(spark):
    paths = [
        "job_9/point_x-20_y42.5_z170.h5",
        "job_9/point_x1_y2.h5",
        "p_1.5.2_-3_4.h5",
    ]
    points = evaluate_expression(
        spark, text.parse_point_from_filename(F.col("value")), paths
    )
    assert points == [(-20, 42.5, 170), None, (1.5, 2, -3)]


def test_weeks_start_on_monday_in_utc(spark):
    timestamps = [
        MONDAY - timedelta(microseconds=1),
        MONDAY,
        MONDAY + timedelta(days=6, hours=23),
    ]
    weeks = evaluate_expression(spark, week_start(F.col("value")), timestamps)
    assert weeks == [date(2025, 2, 24), date(2025, 3, 3), date(2025, 3, 3)]


def test_finite_or_zero_replaces_nan_infinity_and_null(spark):
    values = [-1.5, NAN, INF, -INF, None]
    assert evaluate_expression(spark, finite_or_zero("value"), values) == [
        -1.5,
        0,
        0,
        0,
        0,
    ]


@pytest.mark.parametrize("offset", [0.0, 1e7])
def test_weighted_statistics_match_numpy_on_repeated_values(spark, offset):
    rng = np.random.default_rng(3)
    values = offset + rng.normal(size=200)
    weights = rng.integers(1, 50, size=200)
    df = make_df(spark, value=values, weight=weights).repartition(5)
    actual = df.agg(
        weighted_mean("value", "weight"), weighted_stddev("value", "weight")
    ).first()
    repeated = np.repeat(values, weights)
    assert tuple(actual) == pytest.approx(
        (repeated.mean(), repeated.std(ddof=1)), rel=1e-7
    )


def test_weighted_stddev_of_constant_values_is_exactly_zero(spark):
    df = make_df(spark, value=[0.1] * 343, weight=[1] * 343).repartition(7)
    assert df.agg(weighted_stddev("value", "weight")).first()[0] == 0
    assert df.limit(1).agg(weighted_stddev("value", "weight")).first()[0] is None
