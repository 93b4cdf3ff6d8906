"""Reproducible samples and previews.

A seeded sample ranks keys by the MD5 of '<seed>:<key>' and takes the n smallest (ties by key). It is
deterministic, independent of partitioning, and a larger n keeps a smaller sample as its head. Spark
plans `orderBy(...).limit(n)` as a per-partition top-n followed by one merge of at most n rows per
partition, so no global sort runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_order(key: str, seed: int):
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def seeded_sample(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """The n rows with the smallest md5('<seed>:<key>'), ties by key, numbered from 1 as `rank`."""
    ordered = df.withColumn("_order", sample_order(key, seed))
    top = ordered.orderBy("_order", key).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy("_order", key)).cast("int")).drop("_order")


def seeded_keys(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """The seeded sample of the distinct values of `key` (one column)."""
    return seeded_sample(df.select(key).distinct(), key, n, seed).select(key)


def preview(df: DataFrame, key: str, n: int = 50) -> DataFrame:
    """The first n rows in key order."""
    return df.orderBy(key).limit(n)
