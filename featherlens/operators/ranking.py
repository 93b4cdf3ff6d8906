"""Exact ranks of a column's values, for tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featherlens.session import stored


def mean_ranks(rows: DataFrame, group: str, value: str) -> DataFrame:
    """(group, value, rank) of the distinct values in each group; equal values share the mean of their ranks.

    `n` says how often a row counts. Values are counted first, so one that a third of all rows hold is one row here. The counts are sorted by
    ranges over all tasks and added up inside each range; what stands before a range comes from one small row for each.
    """
    counted = rows.groupBy(group, value).agg(F.sum("n").alias("n"))
    ranged = stored(counted.repartitionByRange(group, value).withColumn("part", F.spark_partition_id()), "value-counts")
    inside = Window.partitionBy(group, "part").orderBy(value)
    parts = ranged.groupBy(group, "part").agg(F.sum("n").alias("size"))
    before = parts.withColumn("before", F.sum("size").over(Window.partitionBy(group).orderBy("part")) - F.col("size"))
    return (ranged.withColumn("upto", F.sum("n").over(inside)).join(before.drop("size"), [group, "part"])
            .select(group, value, (F.col("before") + F.col("upto") - (F.col("n") - 1) / 2).alias("rank")))

