"""Exact order statistics (the value at a given rank) without gathering the values in one place.

Each pass counts the candidate values per bucket of the current value range (a grouped aggregation with
map-side partial aggregation, so at most `buckets` small rows reach the driver), keeps the bucket that
holds the wanted rank and narrows the range to that bucket's own minimum and maximum. A bucket whose
values are all equal gives the answer; a bucket with at most `collect_limit` rows is finished by
reading those few values. A value repeated on a third of all rows is one bucket with min = max and ends
the search at once. The values are stored once as a table so passes do not recompute their source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featherlens.session import stored


def exact_ranks(df: DataFrame, column: str, ranks: list[int], buckets: int = 4096,
                collect_limit: int = 4096, max_passes: int = 64) -> dict[int, float]:
    """Values at the given 1-based ranks of the non-null `column` values in ascending order."""
    spark = df.sparkSession
    values = stored(df.select(F.col(column).cast("double").alias("v")).filter(F.col("v").isNotNull()), "rank-values")
    endless = float("inf")
    finite = values.filter(F.abs("v") < endless)
    stats = finite.agg(F.count("v").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    low, n = values.agg(F.count_if(F.col("v") == -endless), F.count("v")).first()
    out: dict[int, float] = {}
    for rank in ranks:
        if not 1 <= rank <= n:
            raise ValueError(f"rank {rank} outside 1..{n}")
        if low < rank <= low + stats["n"]:
            out[rank] = _select(finite, rank - low, stats["lo"], stats["hi"], 0, stats["n"], buckets, collect_limit,
                                max_passes)
        else:
            out[rank] = -endless if rank <= low else endless
    return out


def _select(values: DataFrame, rank: int, lo: float, hi: float, below: int, inside: int, buckets: int,
            collect_limit: int, max_passes: int) -> float:
    """Value of `rank` given that `below` values are < lo and `inside` values lie in [lo, hi]."""
    for _ in range(max_passes):
        if lo == hi:
            return lo
        window = values.filter((F.col("v") >= lo) & (F.col("v") <= hi))
        if inside <= collect_limit:
            vals = sorted(r["v"] for r in window.collect())
            return vals[rank - below - 1]
        width = hi / buckets - lo / buckets  # hi - lo may be too large for a double
        bucket = F.least(F.floor(F.col("v") / F.lit(width) - F.lit(lo / width)).cast("long"), F.lit(buckets - 1))
        hist = (window.groupBy(bucket.alias("b"))
                .agg(F.count("v").alias("c"), F.min("v").alias("lo"), F.max("v").alias("hi"))
                .orderBy("b").collect())
        for row in hist:
            if below + row["c"] >= rank:
                lo, hi, inside = row["lo"], row["hi"], row["c"]
                break
            below += row["c"]
        else:
            raise RuntimeError("rank not found in histogram")
    raise RuntimeError("selection did not converge")


def exact_median(df: DataFrame, column: str) -> float | None:
    """The middle value, or the mean of the two middle values for an even count; None without values."""
    n = df.filter(F.col(column).isNotNull()).count()
    if n == 0:
        return None
    lo_rank, hi_rank = (n + 1) // 2, n // 2 + 1
    got = exact_ranks(df, column, sorted({lo_rank, hi_rank}))
    return (got[lo_rank] + got[hi_rank]) / 2.0
