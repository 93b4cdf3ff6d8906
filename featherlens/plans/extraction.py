"""Feature extraction plans: the vision stage, the text stage and the single-pass job.

The vision stage turns scanned images plus detector and face outputs into one typed record per kept
box (or one -1 record per image without boxes). The text stage adds crop text, whole-image text and
an embedding to each vision record, one output row per input row. The single pass does both at once
from the first detector attempt only.

Plan shape: the detector log is aggregated by image path, the box table joins it on path and is
numbered by a window on path, and the records (kept boxes plus -1 rows) are gathered per image on that
same partitioning. Only then are the compressed image bytes shuffled to meet their records; each image
is decoded once in an Arrow batch and all its records come out with crop windows and colour
statistics. The face join follows. The box table is read and shuffled once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featherlens.functions.emotions import dominant_emotion
from featherlens.functions.paths import basename, crop_path, group_dir, image_filename, is_image_path
from featherlens.functions.text import first_non_empty
from featherlens.operators.detections import (
    DEFAULT_THRESHOLD,
    attempt_log,
    detection_records,
    kept_boxes,
)
from featherlens.operators.faces import first_faces
from featherlens.operators.ocr import token_texts
from featherlens.operators.pixels import COLOR_FIELDS, crop_regions

VISION_COLUMNS = (
    "path", "subreddit", "filename", "detection_id", "label", "conf", "bbox", "status", "yolo_error", "has_crop",
    *COLOR_FIELDS, "emotions", "dominant_emotion", "fer_error",
)
TEXT_COLUMNS = (*VISION_COLUMNS, "ocr_text", "ocr_global_text", "embedding_text", "embedding")
SINGLE_PASS_COLUMNS = (
    "path", "subreddit", "filename", "detection_id", "label", "conf", "bbox", *COLOR_FIELDS,
    "emotions", "dominant_emotion", "fer_error", "ocr_text", "ocr_global_text", "embedding_text", "embedding",
    "error",
)
# Record fields carried through the pixel step next to the crop columns.
RECORD_CARRY = ("label", "conf", "bbox", "status", "yolo_error", "outcome", "attempt_error")
CROP_STORE_COLUMNS = (
    "path", "detection_id", "det_index", "has_crop", "crop_box", "crop_width", "crop_height", "crop", "crop_path",
    *COLOR_FIELDS,
)
DEFAULT_CROPS_ROOT = "/data/crops"


@dataclass
class VisionInputs:
    images: DataFrame
    runs: DataFrame
    raw: DataFrame
    faces: DataFrame


def scannable_images(images: DataFrame, ignore_case: bool = False) -> DataFrame:
    """Image files with a .jpg, .jpeg or .png name; the filter reaches the scan before any model work."""
    return images.filter(is_image_path("path", ignore_case))


def detection_plan(inputs: VisionInputs, threshold: float = DEFAULT_THRESHOLD,
                   use: str = "final") -> tuple[DataFrame, DataFrame]:
    """The attempt log of scannable images and their kept boxes."""
    scannable = scannable_images(inputs.images)
    log = attempt_log(inputs.runs).join(scannable.select("path"), "path", "left_semi")
    return log, kept_boxes(log, inputs.raw, threshold, use)


def measured_records(inputs: VisionInputs, threshold: float = DEFAULT_THRESHOLD, use: str = "final",
                     crops_root: str = DEFAULT_CROPS_ROOT, keep_pixels: bool = False) -> DataFrame:
    """Every record (kept boxes and -1 rows) with its crop window, optional crop pixels, crop file name
    and colour statistics: the vision stage before the face join, and the crop store."""
    log, boxes = detection_plan(inputs, threshold, use)
    records = detection_records(log, boxes, use)
    measured = crop_regions(scannable_images(inputs.images), records, keep_pixels, carry=RECORD_CARRY)
    return measured.withColumn(
        "crop_path", F.when(F.col("has_crop"), crop_path("path", "detection_id", crops_root)))


def crop_store(measured: DataFrame) -> DataFrame:
    """The crops of kept boxes, keyed by (path, detection_id)."""
    return measured.filter(F.col("detection_id") >= 0).select(*CROP_STORE_COLUMNS)


def vision_from_measured(measured: DataFrame, faces: DataFrame) -> DataFrame:
    """Stage A records: measured records plus the first face's emotions of boxes with a crop.

    Keeps det_index, outcome and attempt_error next to the vision columns for later stages.
    """
    j = measured.join(first_faces(faces), ["path", "det_index"], "left")
    crop = F.coalesce(F.col("has_crop"), F.lit(False))
    emotions = F.when(crop, F.col("emotions"))
    return j.select(
        "path",
        group_dir("path").alias("subreddit"),
        image_filename("path").alias("filename"),
        "detection_id", "label", "conf", "bbox", "status", "yolo_error", "has_crop",
        *COLOR_FIELDS,
        emotions.alias("emotions"),
        dominant_emotion(emotions).alias("dominant_emotion"),
        F.when(crop, F.col("fer_error")).alias("fer_error"),
        "det_index", "outcome", "attempt_error",
    )


def vision_stage(inputs: VisionInputs, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Stage A as one lazy plan (pixels not kept)."""
    return vision_from_measured(measured_records(inputs, threshold), inputs.faces).select(*VISION_COLUMNS)


def _add_text(v: DataFrame, tokens: DataFrame, embeddings: DataFrame) -> DataFrame:
    """Add ocr_text, ocr_global_text and embedding to records carrying det_index and has_crop."""
    texts = token_texts(tokens)
    per_box = texts.filter(F.col("det_index").isNotNull()).select("path", "det_index", F.col("text").alias("_crop"))
    whole = texts.filter(F.col("det_index").isNull()).select("path", F.col("text").alias("_global"))
    vectors = embeddings.groupBy("path", "detection_id").agg(F.first("embedding").alias("embedding"))
    j = (v.join(per_box, ["path", "det_index"], "left")
         .join(whole, "path", "left")
         .join(vectors, ["path", "detection_id"], "left"))
    crop_text = F.when((F.col("detection_id") >= 0) & F.coalesce("has_crop", F.lit(False)),
                       F.coalesce("_crop", F.lit(""))).otherwise(F.lit(""))
    return (j.withColumn("ocr_text", crop_text)
            .withColumn("ocr_global_text", F.coalesce("_global", F.lit("")))
            .drop("_crop", "_global"))


def text_stage(vision: DataFrame, crops: DataFrame, tokens: DataFrame, embeddings: DataFrame,
               repartition: int = 16) -> DataFrame:
    """Stage B: crop text, whole-image text, the text to embed and the stored embedding for every vision record.

    `crops` is the crop store of the same run (it maps a record to the box's det_index). Row count equals
    the input's; `repartition` is the least number of partitions that the finished texts are spread over, next to the
    session's shuffle partitions (0 or less skips the spread).
    """
    v = vision.select(*VISION_COLUMNS)
    v = v.join(crops.select("path", "detection_id", "det_index"), ["path", "detection_id"], "left")
    j = _add_text(v, tokens, embeddings)
    if repartition and repartition > 0:
        j = j.repartition(max(repartition, int(vision.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    text = first_non_empty("ocr_text", "ocr_global_text", "label", "filename", basename("path"))
    return j.withColumn("embedding_text", text).select(*TEXT_COLUMNS)


def text_from_vision(vision: DataFrame, tokens: DataFrame, embeddings: DataFrame) -> DataFrame:
    """Stage B over vision records that still carry det_index (one lazy plan, no stored tables)."""
    j = _add_text(vision, tokens, embeddings)
    text = first_non_empty("ocr_text", "ocr_global_text", "label", "filename", basename("path"))
    return j.withColumn("embedding_text", text).select(*TEXT_COLUMNS)


def single_pass_features(inputs: VisionInputs, tokens: DataFrame, embeddings: DataFrame,
                         threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Vision and text features in one job from detector attempt 1 only: no status, crop files or retry."""
    vision = vision_from_measured(measured_records(inputs, threshold, use="first"), inputs.faces)
    j = _add_text(vision, tokens, embeddings)
    return j.select(
        *[c for c in SINGLE_PASS_COLUMNS if c not in ("embedding_text", "error")],
        F.coalesce(first_non_empty("ocr_text", "ocr_global_text"), F.lit("")).alias("embedding_text"),
        F.when(F.col("outcome") != "ok", F.col("attempt_error")).alias("error"),
    )
