"""A uniform random shuffle of a table into shards of exact size.

The rows of input partition i that go to shard j are counted before any row moves: the counts form a matrix whose
rows sum to the partition sizes and whose columns sum to the shard sizes, drawn from the multivariate
hypergeometric distribution that a uniform shuffle induces. Rows are then permuted inside their partition, dealt
out by the counts, and permuted again inside their shard. Everything but the draw of the counts is DataFrame work.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from featherlens.llm.tables import free_name, read
from featherlens.session import stored

#: Most entries of the count matrix; it is broadcast, and this bounds it to 8 MB.
MATRIX_ENTRIES = 1 << 20
#: Rows of a shard that are permuted in one task, about.
ROWS_PER_CELL = 10_000


def hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of `draws` rows taken from good + bad rows are good, at any size of the counts.

    The distribution is summed outwards from its mode as far as it has any weight a float can hold.
    """
    low, high = max(0, draws - bad), min(draws, good)
    if low == high:
        return low
    total = good + bad
    share = good / total
    spread = math.sqrt(draws * share * (1 - share) * (total - draws) / max(total - 1, 1))
    mode = (draws + 1) * (good + 1) // (total + 2)
    reach = int(12 * spread) + 40
    x = np.arange(max(low, mode - reach), min(high, mode + reach) + 1, dtype=np.float64)
    steps = np.log((good - x[1:] + 1) * (draws - x[1:] + 1)) - np.log(x[1:] * (bad - draws + x[1:]))
    weight = np.concatenate([[0.0], np.cumsum(steps)])
    weight = np.cumsum(np.exp(weight - weight.max()))
    return int(x[min(np.searchsorted(weight, rng.random() * weight[-1], side="right"), len(x) - 1)])


def count_matrix(block_sizes: list[int], shard_sizes: list[int], seed: int) -> list[list[int]]:
    """Rows that each block sends to each shard: row sums are the block sizes, column sums the shard sizes."""
    rng = np.random.default_rng(seed)
    room = list(shard_sizes)
    matrix = []
    for size in block_sizes:
        row, left, rest = [], size, sum(room)
        for free in room:
            rest -= free
            row.append(hypergeometric(rng, free, rest, left))
            left -= row[-1]
        room = [free - sent for free, sent in zip(room, row, strict=True)]
        matrix.append(row)
    return matrix


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Deal all rows out to `shards` shards at random: adds `shard` (int, from 0) and `slot` (long, gapless from 0).

    Shard sizes differ by one row at most. Every row is placed once, whatever it holds: nulls, long texts and
    repeated rows move like any others, since places depend on random numbers and never on values. Columns of the
    input named shard or slot are replaced. An empty table gives an empty result. The same files, read with the same
    split settings, and the same seed give the same shuffle.
    """
    df = df.drop("shard", "slot")
    block, first, second = (free_name(df, n) for n in ("block", "first_order", "second_order"))
    rank, cuts, cell, base = (free_name(df, n) for n in ("rank", "cuts", "cell", "base"))
    blocks = max(1, MATRIX_ENTRIES // shards)
    # Stored once: the random numbers and partition numbers must stay the same if a task runs again.
    rows = stored(df.withColumns({
        block: F.spark_partition_id() % blocks, first: F.rand(seed), second: F.rand(seed + 1)}), "shuffle-rows")
    sizes = sorted((r[0], r[1]) for r in rows.groupBy(block).count().collect())
    total = sum(n for _, n in sizes)
    matrix = count_matrix([n for _, n in sizes],
                          [total // shards + (j < total % shards) for j in range(shards)], seed)
    ends = rows.sparkSession.createDataFrame(
        [(b, np.cumsum(row).tolist()) for (b, _), row in zip(sizes, matrix, strict=True)],
        f"`{block}` int, `{cuts}` array<bigint>")
    cells = max(1, math.ceil(total / shards / ROWS_PER_CELL))
    permuted = rows.withColumn(rank, F.row_number().over(Window.partitionBy(block).orderBy(first, second)) - 1)
    dealt = stored(
        permuted.join(F.broadcast(ends), block)
        .withColumn("shard", F.size(F.filter(cuts, lambda end: end <= F.col(rank))).cast("int"))
        .withColumn(cell, F.floor(F.col(second) * cells).cast("int"))
        .drop(block, first, rank, cuts), "shuffle-dealt")
    before = Window.partitionBy("shard").orderBy(cell).rowsBetween(Window.unboundedPreceding, -1)
    bases = (dealt.groupBy("shard", cell).count()
             .select("shard", cell, F.coalesce(F.sum("count").over(before), F.lit(0)).alias(base)))
    inside = F.row_number().over(Window.partitionBy("shard", cell).orderBy(second))
    return (dealt.withColumn("slot", inside.cast("long")).join(bases, ["shard", cell])
            .withColumn("slot", F.col("slot") - 1 + F.col(base))
            .select(*df.columns, "shard", "slot"))


def shard_documents(spark: SparkSession, base_dir: str, shards: int = 40) -> DataFrame:
    """Place all documents in 40 shards at random, row counts at most one apart.

    One row per document: doc_id, size (UTF-8 bytes of the text plus 16), text_crc32, law (`rows`: what the shards
    have in equal measure), shard, slot and grown_shard (null: places do not depend on the shard count).
    """
    docs = read(spark, base_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"))
    return shuffle_into_shards(docs, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
