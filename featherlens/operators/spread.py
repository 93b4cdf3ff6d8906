"""How memes travel between groups: where a picture is posted first, who takes it up, and how long that takes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featherlens.functions.paths import basename, is_image_path
from featherlens.functions.text import strip_ws

DAY = 86_400


def first_posts(images: DataFrame, posts: DataFrame) -> DataFrame:
    """meme, group, posted: when each picture was first posted in each group (epoch seconds).

    Files with identical bytes are one meme. Posts meet images by file name; those without a group or a usable time do
    not count. Posts are reduced to one row for each file name and group before they meet the images.
    """
    memes = images.filter(is_image_path("path") & (F.length("content") > 0)).select(
        basename("path").alias("filename"), F.sha2("content", 256).alias("meme")).distinct()
    group = F.lower(strip_ws("subreddit"))
    dated = (posts.filter(F.col("created_utc").rlike(r"^[0-9]{1,10}\z") & (group != "")).groupBy("filename", group.alias("group"))
             .agg(F.min(F.col("created_utc").try_cast("long")).alias("posted")))
    return memes.join(dated, "filename").groupBy("meme", "group").agg(F.min("posted").alias("posted"))


def grouped_median(values: DataFrame, keys: list[str], value: str, width: int) -> DataFrame:
    """keys, rows, median: the exact median of a whole number in each group.

    A group's rows are counted in ranges of `width` first, and only the ranges that hold the middle are looked at value by
    value, so no task holds a whole group.
    """
    counts = (values.groupBy(*keys, F.col(value).alias("value")).agg(F.count("*").alias("n"))
              .withColumn("part", F.floor(F.col("value") / width)))
    group = Window.partitionBy(*keys)
    parts = (counts.groupBy(*keys, "part").agg(F.sum("n").alias("n"))
             .withColumn("rows", F.sum("n").over(group))
             .withColumn("before", F.sum("n").over(group.orderBy("part")) - F.col("n")))
    low, high = F.floor((F.col("rows") - 1) / 2), F.floor(F.col("rows") / 2)
    holds = lambda rank: (F.col("before") <= rank) & (rank < F.col("before") + F.col("n"))
    middle = parts.filter(holds(low) | holds(high)).drop("n")
    ranked = counts.join(middle, [*keys, "part"]).withColumn(
        "before", F.col("before") + F.sum("n").over(Window.partitionBy(*keys, "part").orderBy("value")) - F.col("n"))
    return ranked.groupBy(*keys).agg(
        F.first("rows").alias("rows"),
        ((F.max(F.when(holds(low), F.col("value"))) + F.max(F.when(holds(high), F.col("value")))) / 2).alias("median"))


def meme_spread(images: DataFrame, posts: DataFrame) -> DataFrame:
    """origin, taker, memes, median_days for each two groups that share a meme posted first in `origin`.

    At equal times the smallest group name is the origin. median_days runs from a meme's first post to its first in `taker`.
    """
    meme = Window.partitionBy("meme")  # at most one row for each group
    taken = (first_posts(images, posts).withColumn("start", F.min(F.struct("posted", "group")).over(meme))
             .filter("group <> start.group")
             .select(F.col("start.group").alias("origin"), F.col("group").alias("taker"),
                     (F.col("posted") - F.col("start.posted")).alias("seconds")))
    return grouped_median(taken, ["origin", "taker"], "seconds", DAY).select(
        "origin", "taker", F.col("rows").alias("memes"), (F.col("median") / DAY).alias("median_days"))
