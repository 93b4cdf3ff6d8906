"""Words whose share of the posts rose most from one week to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featherlens.functions.text import WHITESPACE_CLASS
from featherlens.operators.topk import top_k_per_group

#: Rises are compared to so many decimal places, so that equal shares tie.
PLACES = 9


def weekly_words(posts: DataFrame) -> DataFrame:
    """week (its Monday), words: the distinct lower-case words of each post's image text and title.

    Exact repeats of a post count once; posts without a usable time are left out.
    """
    dated = posts.filter(F.col("created_utc").rlike(r"^[0-9]{1,10}\z")).distinct()
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("created_utc").try_cast("long") / 86_400).cast("int"))
    said = F.lower(F.concat_ws(" ", "extracted_text", "post_title"))
    return dated.select(F.trunc(day, "week").alias("week"),
                        F.array_distinct(F.split(said, "(?U)" + WHITESPACE_CLASS + "+")).alias("words"))


def trending_words(posts: DataFrame, k: int = 10) -> DataFrame:
    """The k words of each week whose share of the posts rose most against the week before.

    Columns: week, rank, word, posts (with the word), share, rise. Only rises above 0 count, ties go by word, and a week
    that follows one without posts has no rows.
    """
    said = weekly_words(posts)
    weeks = said.groupBy("week").agg(F.count("*").alias("total"))
    before = weeks.select(F.date_add("week", 7).alias("week"), F.col("total").alias("total_before"))
    totals = F.broadcast(weeks.join(before, "week"))  # one row a week: 16,534 at most, as times have ten digits
    history = Window.partitionBy("word").orderBy("week")
    counts = (said.select("week", F.explode("words").alias("word")).filter("word <> ''")
              .groupBy("week", "word").agg(F.count("*").alias("posts"))
              .withColumn("posts_before", F.when(F.lag("week").over(history) == F.date_sub("week", 7), F.lag("posts").over(history))))
    share = F.col("posts") / F.col("total")
    rises = (counts.join(totals, "week").withColumn("share", share)
             .withColumn("rise", share - F.coalesce(F.col("posts_before") / F.col("total_before"), F.lit(0.0)))
             .filter(F.round("rise", PLACES) > 0))
    ranked = top_k_per_group(rises, ["week"], [F.round("rise", PLACES).desc(), F.col("word")], k, slice_by=["word"])
    return ranked.select("week", "rank", "word", "posts", "share", "rise")
