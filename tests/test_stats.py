"""Collection statistics and the two-phase user aggregate on hand-made values."""

import math

import pytest
from pyspark.sql import types as T

from tessera.operators.custom import aggregate_by_key, fold_spec, sum_count_spec
from tessera.operators.stats import summary_statistics, xor_checksum


@pytest.mark.parametrize("parts", [1, 2, 16])
def test_statistics_are_population_forms(spark, parts):
    df = spark.createDataFrame([(float(v),) for v in [2, 4, 4, 4, 5, 5, 7, 9]], "value double").repartition(parts)
    r = summary_statistics(df, "value").first()
    assert (r.rows, r.n, r.max, r.min, r.sum, r.mean, r.variance, r.stdev) == (8, 8, 9.0, 2.0, 40.0, 5.0, 4.0, 2.0)


def test_statistics_of_nothing(spark):
    df = spark.createDataFrame([], "value double")
    r = summary_statistics(df, "value").first()
    assert (r.rows, r.n, r.sum, r.max, r.mean, r.variance) == (0, 0, 0.0, None, None, None)


def test_nan_is_the_largest_and_poisons_sums(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "value double")
    r = summary_statistics(df, "value").first()
    assert math.isnan(r.max) and r.min == 1.0 and math.isnan(r.sum) and r.n == 2 and r.rows == 3


@pytest.mark.parametrize("parts", [1, 3, 9])
def test_two_phase_aggregate_does_not_depend_on_splits(spark, parts):
    rows = [("a", 1.0), ("a", 2.0), ("b", None), ("a", 3.0), ("b", 4.0), ("c", float("nan"))]
    df = spark.createDataFrame(rows, "k string, v double").repartition(parts)
    got = {r.k: (r.state_0, r.state_1) for r in aggregate_by_key(df, "k", "v", sum_count_spec()).collect()}
    assert got["a"] == (6.0, 3.0) and got["b"] == (4.0, 1.0)
    assert math.isnan(got["c"][0]) and got["c"][1] == 1.0


def test_fold_with_product(spark):
    df = spark.createDataFrame([("x", float(v)) for v in [1, 2, 3, 4]], "k string, v double").repartition(3)
    got = aggregate_by_key(df, "k", "v", fold_spec(1.0, lambda a: float(a.prod()))).first()
    assert got.state_0 == 24.0


def test_whole_numbers_stay_exact_in_folds(spark):
    large = 2**53 + 1  # the first whole number that a double can't hold
    df = spark.createDataFrame([(large, large), (large, None), (None, 7), (large - 1, 3)], "k bigint, v bigint").repartition(3)
    largest = fold_spec(-(2**63), lambda a: int(a.max()), T.LongType())
    got = {r.k: r.state_0 for r in aggregate_by_key(df, "k", "v", largest).collect()}
    assert got == {large: large, None: 7, large - 1: 3}


def test_xor_cancels_repeats(spark):
    df = spark.createDataFrame([(1, 5), (1, 5), (1, 3), (2, None)], "u bigint, v bigint")
    got = {r.u: (r.checksum, r.rows) for r in xor_checksum(df, "v", ["u"]).collect()}
    assert got == {1: (3, 3), 2: (0, 1)}
