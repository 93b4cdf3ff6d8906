"""Which images a next run still has to process."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featherlens.functions.paths import group_dir, is_image_path
from featherlens.operators.detections import number_detections


def backlog(images: DataFrame, runs: DataFrame, raw: DataFrame, embeddings: DataFrame) -> DataFrame:
    """One row per scannable, non-empty image that is not finished: path, subreddit, next_step, records_missing.

    next_step is 'vision' for an image that no detector saw, 'retry' for one that decoded but whose last attempt failed,
    and 'text' for one with records that have no vector yet. An all-zero vector counts: it stands for blank text.
    """
    waiting = images.filter(is_image_path("path") & (F.col("length") > 0)).select("path")
    last = runs.groupBy("path").agg(
        F.max_by(F.struct("outcome", "image_width"), F.struct("attempt", "run_at")).alias("last"))
    encoded = embeddings.filter(F.size("embedding") > 0).select("path", "detection_id")
    missing = (number_detections(runs, raw).join(encoded, ["path", "detection_id"], "left_anti")
               .groupBy("path").agg(F.count(F.lit(1)).alias("missing")))
    step = (F.when(F.col("last").isNull(), "vision")
            .when((F.col("last.outcome") != "ok") & F.col("last.image_width").isNotNull(), "retry")
            .when(F.col("missing") > 0, "text"))
    return (waiting.join(last, "path", "left").join(missing, "path", "left").withColumn("next_step", step)
            .filter(F.col("next_step").isNotNull())
            .select("path", group_dir("path").alias("subreddit"), "next_step",
                    F.when(F.col("next_step") == "text", F.col("missing")).alias("records_missing")))
