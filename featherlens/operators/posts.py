"""Posts beside the features of their images, for studying what makes a post successful."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featherlens.functions.text import strip_ws
from featherlens.functions.vectors import is_valid_embedding

EMBEDDING_SIZE = 384


def post_score(text: Column | str) -> Column:
    """A score such as '37', '-2.5' or '1.2k' as a number; null for anything else."""
    plain = strip_ws(text)
    number = F.regexp_extract(plain, r"^([+-]?[0-9]+(?:\.[0-9]+)?)[kK]?\z", 1).try_cast("double")
    return F.when(F.lower(F.right(plain, F.lit(1))) == "k", number * 1000).otherwise(number)


def image_features(records: DataFrame, size: int = EMBEDDING_SIZE) -> DataFrame:
    """One row per image of text-stage records: counts, mean colours, text length and mean vector."""
    usable = is_valid_embedding("embedding") & (F.size("embedding") == size)
    totals = records.groupBy("path").agg(
        F.first("subreddit").alias("subreddit"), F.first("filename").alias("filename"),
        F.count_if(F.col("detection_id") >= 0).alias("detections"),
        F.count_if(F.col("label") == "person").alias("persons"),
        F.count_if(F.col("emotions").isNotNull()).alias("faces"),
        *[F.avg(c).alias(c) for c in ("h_mean", "s_mean", "v_mean")],
        F.length(strip_ws(F.first("ocr_global_text"))).cast("long").alias("text_length"),
        F.collect_list(F.when(usable, F.col("embedding"))).alias("vectors"))
    zeros = F.array_repeat(F.lit(0.0), size)
    added = F.aggregate("vectors", zeros, lambda total, v: F.zip_with(total, v, lambda a, b: a + b))
    mean = F.transform(added, lambda x: x / F.size("vectors"))
    return totals.withColumn("embedding", F.when(F.size("vectors") > 0, mean)).drop("vectors")


def post_features(records: DataFrame, posts: DataFrame) -> DataFrame:
    """The rows of `matched_posts` whose score is usable."""
    return matched_posts(records, posts).filter("score is not null")


def matched_posts(records: DataFrame, posts: DataFrame) -> DataFrame:
    """One row per image and post of the same file name; repeated posts count once.

    score is null where the post's is not a number, and posted_hour, in UTC, without a usable time.
    """
    seconds = F.when(F.col("created_utc").rlike(r"^[0-9]{1,10}\z"), F.col("created_utc")).try_cast("long")
    scored = posts.distinct().select(
        "filename", post_score("score").alias("score"),
        F.floor(seconds % 86400 / 3600).cast("int").alias("posted_hour"))
    return image_features(records).join(scored, "filename").select(
        "path", "subreddit", "filename", "score", "posted_hour", "detections", "persons", "faces", "h_mean", "s_mean",
        "v_mean", "text_length", "embedding")
