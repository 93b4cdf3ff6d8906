"""Streaming vision stage: images are processed as they arrive, each path once.

Each micro-batch runs the batch vision stage on its new images against the detector and face tables
and writes its records under its own batch folder (partitioned by group). Rewriting a batch folder on
a retried batch replaces it, and the set of seen paths lives in the checkpoint, so stopping and
restarting the stream neither loses nor repeats records. Over all arrivals the result equals the batch
vision stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from featherlens.functions.paths import is_image_path
from featherlens.plans.extraction import VISION_COLUMNS, VisionInputs, measured_records, vision_from_measured

VISION_SCHEMA = (
    "path string, filename string, detection_id int, label string, conf double, bbox array<int>, "
    "status string, yolo_error string, has_crop boolean, r_mean double, g_mean double, b_mean double, "
    "r_std double, g_std double, b_std double, h_mean double, s_mean double, v_mean double, "
    "emotions map<string,double>, dominant_emotion string, fer_error boolean, subreddit string"
)


def start_incremental_vision(files: DataFrame, runs: DataFrame, raw: DataFrame, faces: DataFrame,
                             output_path: str, checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    """Run Stage A over a stream of image files (path, modification_time, length, content)."""
    new_images = files.filter(is_image_path("path")).dropDuplicates(["path"])

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            inputs = VisionInputs(batch, runs, raw, faces)
            records = vision_from_measured(measured_records(inputs), faces).select(*VISION_COLUMNS)
            (records.write.mode("overwrite").partitionBy("subreddit")
             .parquet(f"{output_path.rstrip('/')}/batch_id={batch_id}"))
        finally:
            batch.unpersist()

    writer = (new_images.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_incremental_vision(spark: SparkSession, output_path: str) -> DataFrame:
    """All records written so far, with the vision stage's columns ('' groups restored)."""
    df = spark.read.schema(VISION_SCHEMA + ", batch_id bigint").parquet(output_path)
    return df.withColumn("subreddit", F.coalesce("subreddit", F.lit(""))).select(*VISION_COLUMNS)
