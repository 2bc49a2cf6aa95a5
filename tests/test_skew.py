"""A key holding a large share of the rows is split, never gathered whole into one task."""

import random

from pyspark.sql import functions as F
from tessera.operators.custom import aggregate_by_key, sum_count_spec


def test_hot_key_reaches_the_merge_as_one_state_per_partition(spark):
    df = spark.createDataFrame([("hot", 1.0)] * 3000 + [("cold", 2.0)], "k string, v double").repartition(12)
    out = aggregate_by_key(df, "k", "v", sum_count_spec())
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "FlatMapGroupsInArrow" in plan
    got = {r.k: (r.state_0, r.state_1) for r in out.collect()}
    assert got == {"hot": (3000.0, 3000.0), "cold": (2.0, 1.0)}
