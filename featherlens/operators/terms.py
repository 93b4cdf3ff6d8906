"""Most frequent OCR words per group: what each group's images say, for comparing groups by their captions.

Words are lower-cased runs of Unicode letters and digits in the whole-image OCR text (crop text repeats
parts of it, so it is left out). Counting is one aggregation over (group, word) with map-side partial
aggregation, so a group holding a third of all tokens still sends one small row per word and task.

The top k per group is exact and never puts a whole group in one task (operators.topk): the words
of a group are ranked in hash slices first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featherlens.functions.paths import group_dir
from featherlens.operators.topk import top_k_per_group

# Anything that is not a letter or a digit separates words.
WORD_SEPARATOR = r"[^\p{L}\p{N}]+"


def token_words(tokens: DataFrame) -> DataFrame:
    """(path, subreddit, term): one row per word of every readable whole-image token."""
    readable = tokens.filter(F.col("det_index").isNull() & F.col("error").isNull() & F.col("text").isNotNull())
    words = readable.select("path", F.explode(F.split(F.lower("text"), WORD_SEPARATOR)).alias("term"))
    return words.filter(F.col("term") != "").select("path", group_dir("path").alias("subreddit"), "term")


def group_terms(tokens: DataFrame, k: int = 10, slices: int = 64) -> DataFrame:
    """The k most frequent words of every group with their occurrences and the images they occur in.

    Ranked by occurrences (descending), then word; rank starts at 1. Groups without readable text
    have no rows.
    """
    counts = (token_words(tokens).groupBy("subreddit", "term")
              .agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct("path").alias("images")))
    order = [F.col("occurrences").desc(), F.col("term")]
    ranked = top_k_per_group(counts, ["subreddit"], order, k, slice_by=["term"], slices=slices)
    return ranked.select("subreddit", "rank", "term", "occurrences", "images")
