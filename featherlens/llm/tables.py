"""Small helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featherlens.session import stored

#: Length of the bitmap that `possible_matches` makes of keys.
FILTER_BITS = 1 << 24


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The Parquet table `name` of a corpus directory."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def texts(docs: DataFrame) -> DataFrame:
    """doc_id and text alone; a null text is an empty one."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))


def text_key(text: Column | str = "text") -> Column:
    """16 bytes that stand for a text: equal for equal texts only."""
    return F.unhex(F.md5(F.encode(F.col(text) if isinstance(text, str) else text, "UTF-8")))


def possible_matches(rows: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """The rows whose column `name` occurs in the same column of `keys`, and a few others.

    A bitmap of the keys' hashes, of 2 MB at most, is broadcast, so that most other rows are dropped where they are read
    and a join that follows need not shuffle them.
    """
    place = F.pmod(F.xxhash64(name), F.lit(FILTER_BITS)) + 1
    bitmaps = (keys.select(place.alias("_place")).groupBy(F.bitmap_bucket_number("_place").alias("_block"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_bits")))
    bit = F.bitmap_bit_position(place).cast("int")
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(bit, 3) + 1, F.lit(1))), 16, 10).cast("int")
    return (rows.withColumn("_block", F.bitmap_bucket_number(place)).join(F.broadcast(bitmaps), "_block")
            .filter(F.getbit(byte, bit.bitwiseAND(7)) == 1).select(*rows.columns))


def free_name(df: DataFrame, name: str) -> str:
    """`name`, with underscores in front until the frame has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def settled(df: DataFrame, name: str) -> DataFrame:
    """`df` as a stored table, with a hint to the driver's JVM to collect its garbage.

    Spark deletes the shuffle files behind a frame when the frame is collected; without the hint, the files of finished
    steps may fill the disks for as long as a long job runs.
    """
    table = stored(df, name)
    df.sparkSession.sparkContext._jvm.System.gc()
    return table
