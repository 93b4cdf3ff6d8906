"""Sliced top-k per group equals a plain window rank over each whole group."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from featherlens.operators.topk import top_k_per_group


def test_sliced_top_k_equals_window_rank(spark):
    rnd = random.Random(3)
    # One hot group with most rows, a few small groups (some smaller than k), a null group, many tied scores.
    rows = [("hot", i, rnd.randint(0, 20)) for i in range(3000)]
    rows += [(f"g{j}", i, rnd.randint(0, 5)) for j in range(10) for i in range(j)]
    rows += [(None, i, i % 3) for i in range(12)]
    df = spark.createDataFrame(rows, "grp string, id int, score int")
    order = [F.desc("score"), F.col("id")]
    for k in (1, 5, 50):
        for slices in (1, 4, 64):
            got = top_k_per_group(df, ["grp"], order, k, slice_by=["id"], slices=slices)
            want = (df.withColumn("rank", F.row_number().over(Window.partitionBy("grp").orderBy(*order)))
                    .filter(F.col("rank") <= k))
            assert sorted(map(tuple, got.select("grp", "id", "score", "rank").collect()), key=str) == \
                sorted(map(tuple, want.select("grp", "id", "score", "rank").collect()), key=str)
