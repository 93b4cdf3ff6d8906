"""Exact top-k per group that never puts a whole group in one task.

A window over a group sorts the whole group in one task, and one group may hold a third of all rows.
Here the rows of a group are first split into `slices` by a hash of `slice_by`; the top k of every
(group, slice) is ranked on its own, and the final rank of a group sees at most slices x k rows. Each
row lives in exactly one slice, so the overall top k is among the slices' top k; with a total order
(the order ends in a unique key) the result equals a plain window rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    slice_by: Sequence[str], slices: int = 64, rank_col: str = "rank") -> DataFrame:
    """The first k rows of every group by `order`, numbered 1..k in `rank_col` (an int)."""
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(*slice_by), F.lit(slices)))
    first = Window.partitionBy(*group, "_slice").orderBy(*order)
    kept = sliced.withColumn("_r", F.row_number().over(first)).filter(F.col("_r") <= k).drop("_r", "_slice")
    final = Window.partitionBy(*group).orderBy(*order)
    return kept.withColumn(rank_col, F.row_number().over(final).cast("int")).filter(F.col(rank_col) <= k)
