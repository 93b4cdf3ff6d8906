"""Exact order statistics against numpy, with repeated values, a hot value and tiny inputs."""

import numpy as np
import pytest

from featherlens.operators.selection import exact_median, exact_ranks


@pytest.mark.parametrize("case", ["spread", "hot", "ties", "tiny", "even"])
def test_ranks_match_sorting(spark, case):
    rng = np.random.default_rng(7)
    if case == "spread":
        vals = rng.normal(size=20000).tolist()
    elif case == "hot":
        vals = rng.random(15000).tolist() + [0.5] * 9000       # a third of the rows share one value
    elif case == "ties":
        vals = np.round(rng.random(30000), 2).tolist()
    elif case == "tiny":
        vals = [3.0]
    else:
        vals = [1.0, 4.0, 2.0, 10.0]
    df = spark.createDataFrame([(float(v),) for v in vals] + [(None,)], "x double")
    srt = sorted(vals)
    ranks = sorted({1, len(vals), (len(vals) + 1) // 2, max(1, len(vals) // 3)})
    got = exact_ranks(df, "x", ranks, buckets=64, collect_limit=100)
    assert got == {r: srt[r - 1] for r in ranks}
    assert exact_median(df, "x") == pytest.approx(float(np.median(vals)))


def test_median_of_nothing(spark):
    assert exact_median(spark.createDataFrame([(None,)], "x double"), "x") is None


def test_median_with_infinities_and_huge_values(spark):
    from pyspark.sql import functions as F

    from featherlens.operators.selection import exact_median

    ends = spark.createDataFrame([(float("inf"),), (float("-inf"),), (1.7e308,), (-1.7e308,)], "v double")
    rows = spark.range(6001).select(F.col("id").cast("double").alias("v")).unionByName(ends)
    assert exact_median(rows, "v") == 3000.0
    assert exact_median(ends.filter("v > 1.8e307").unionByName(ends.filter("v = double('inf')")), "v") == float("inf")
