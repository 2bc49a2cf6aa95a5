"""Collection statistics over a column, for the whole table or per group.

All are Spark's built-in aggregates with partial (map-side) aggregation. Variance and standard
deviation are the population forms; the sum of no values is 0, other statistics of no values NULL.
NaN follows Spark's ordering, in which NaN is larger than every number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def statistic_columns(col: str):
    c = F.col(col)
    return [
        F.count(F.lit(1)).alias("rows"),
        F.count(c).alias("n"),
        F.max(c).alias("max"),
        F.min(c).alias("min"),
        F.coalesce(F.sum(c), F.lit(0.0)).alias("sum"),
        F.avg(c).alias("mean"),
        F.var_pop(c).alias("variance"),
        F.stddev_pop(c).alias("stdev"),
    ]


def summary_statistics(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """rows, n, max, min, sum, mean, population variance and stdev of ``col``."""
    aggs = statistic_columns(col)
    if by:
        return df.groupBy(*by).agg(*aggs)
    return df.agg(*aggs)


def xor_checksum(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Bitwise XOR of the non-NULL values per group, starting from 0, and the group's row count."""
    return df.groupBy(*by).agg(
        F.coalesce(F.bit_xor(value), F.lit(0).cast("long")).alias("checksum"),
        F.count(F.lit(1)).alias("rows"),
    )


def exact_medians(df: DataFrame, by: Sequence[str], value: str, step: float) -> DataFrame:
    """Per group the exact median of ``value``; of an even number of values, the mean of the middle two.

    A group's values are counted in steps of width ``step`` first, and only the steps that hold its middle
    are put in order. So a group with most of the rows is neither sorted nor held in memory by one task.
    Rows with a NULL in ``by`` and values that are NULL or NaN don't count; groups without values have no row.
    """
    values = df.select(*by, F.col(value).cast("double").alias("_value")).dropna().where(~F.isnan("_value"))
    counted = values.withColumn("_step", F.floor(F.col("_value") / step)).groupBy(*by, "_step", "_value").agg(F.count("*").alias("_n"))

    steps = counted.groupBy(*by, "_step").agg(F.sum("_n").alias("_in_step"))
    upto = F.sum("_in_step").over(Window.partitionBy(*by).orderBy("_step"))
    total = F.sum("_in_step").over(Window.partitionBy(*by))
    middle = steps.select(
        *by, "_step", (upto - F.col("_in_step")).alias("_before"), upto.alias("_upto"),
        F.floor((total + 1) / 2).alias("_low"), F.floor(total / 2 + 1).alias("_high"),
    ).where("_before < _high AND _upto >= _low")

    last = F.col("_before") + F.sum("_n").over(Window.partitionBy(*by, "_step").orderBy("_value"))
    placed = counted.join(middle.drop("_upto"), [*by, "_step"]).withColumn("_last", last)
    at = lambda rank: F.max(F.when((F.col(rank) <= F.col("_last")) & (F.col(rank) > F.col("_last") - F.col("_n")), F.col("_value")))
    return placed.groupBy(*by).agg(((at("_low") + at("_high")) / 2).alias("median"))


def rows_per_partition(df: DataFrame) -> DataFrame:
    """How the rows of a DataFrame spread over its current partitions: a physical skew report.

    Empty partitions do not appear. ``share`` is each partition's fraction of all rows.
    """
    counts = df.groupBy(F.spark_partition_id().alias("partition")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy()))
