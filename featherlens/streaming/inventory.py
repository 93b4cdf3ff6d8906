"""Streaming image inventory: image counts per group, kept current as files arrive.

Files may arrive in any order, late ones included, and the same path may be delivered twice: each
path counts once (the set of seen paths is streaming state, kept in the checkpoint). The per-group
counts are written in complete mode through `foreachBatch`, each batch overwriting one small table, so
a restarted query neither loses nor double-counts anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from featherlens.functions.paths import group_dir, is_image_path


def corpus_inventory_stream(files: DataFrame) -> DataFrame:
    """Streaming counts of image files (any-case .jpg, .jpeg, .png) per group directory, each path once."""
    images = files.filter(is_image_path("path", ignore_case=True)).select("path")
    return (images.dropDuplicates(["path"])
            .groupBy(group_dir("path").alias("subreddit"))
            .agg(F.count(F.lit(1)).alias("n_images")))


def start_corpus_inventory(files: DataFrame, output_path: str, checkpoint_path: str,
                           available_now: bool = True) -> StreamingQuery:
    """Run the inventory stream into a Parquet table at `output_path` (overwritten with each update)."""

    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output_path)

    writer = (corpus_inventory_stream(files).writeStream.outputMode("complete")
              .foreachBatch(write_snapshot).option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_inventory(spark: SparkSession, output_path: str) -> DataFrame:
    return spark.read.schema("subreddit string, n_images bigint").parquet(output_path)
