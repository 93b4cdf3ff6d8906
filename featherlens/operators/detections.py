"""Detector output as tables: attempt resolution, kept boxes, numbering, status and box geometry.

The detector's answers arrive as a run log (one row per attempt of an image) and a box table (one row
per box of an ok attempt). Everything here is a grouping by image path, which is also the natural
partitioning key: the log aggregation, the box join and the numbering window all share one hash
partitioning on `path`, so the box table is shuffled once. A single image yields a bounded number of
boxes (the detector caps its output per image), so no per-path group can grow with the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featherlens.functions.boxes import box_label, clamped_window, truncated_box

DEFAULT_THRESHOLD = 0.25

# Attempt fields in sort order: attempt number first, then log time, so that among rows logged for the
# same attempt the latest one counts as that attempt's outcome.
_ATTEMPT_FIELDS = ("attempt", "run_at", "device", "outcome", "model_name", "error_text", "image_width",
                   "image_height")

# Status values of a record, by the outcome of the detector attempt that produced it.
STATUS_OK = "ok"
STATUS_FALLBACK = "cpu_fallback_after_oom"
STATUS_FALLBACK_FAILED = "oom_fallback_failed"
STATUS_OOM = "oom"
STATUS_UNAVAILABLE = "yolo_unavailable"
STATUS_ERROR = "yolo_error"
# Separator between the GPU error and the CPU retry error in a record's yolo_error.
RETRY_ERROR_SEPARATOR = "; cpu_retry="


def attempt_log(runs: DataFrame) -> DataFrame:
    """One row per path with its distinct attempts sorted by attempt number (`log`).

    Rows logged twice are identical, so the set removes them. Adds `final` (the highest attempt; the
    latest logged row if that attempt was logged differently twice), `previous` (the last row of a lower
    attempt), `first` (attempt number 1, if logged) and `yolo_error`.
    """
    log = runs.groupBy("path").agg(F.array_sort(F.collect_set(F.struct(*_ATTEMPT_FIELDS))).alias("log"))
    # An attempt that was logged again later counts once, by its last row.
    last = F.filter("log", lambda a, k: ~F.get("log", k + 1)["attempt"].eqNullSafe(a["attempt"]))
    errors = F.filter(last, lambda a: a["error_text"].isNotNull())
    final = F.element_at("log", -1)
    earlier = F.filter("log", lambda a: a["attempt"] < final["attempt"])
    firsts = F.filter("log", lambda a: a["attempt"] == 1)
    return log.select(
        "path",
        "log",
        final.alias("final"),
        F.when(F.size(earlier) > 0, F.element_at(earlier, -1)).alias("previous"),
        F.when(F.size(firsts) > 0, F.element_at(firsts, -1)).alias("first"),
        F.when(F.size(errors) > 0,
               F.array_join(F.transform(errors, lambda a: a["error_text"]), RETRY_ERROR_SEPARATOR)).alias("yolo_error"),
    )


def resolve_attempts(runs: DataFrame) -> DataFrame:
    """One final outcome per image: the highest attempt's fields, attempt count and whether any ran out of memory."""
    log = attempt_log(runs)
    f = F.col("final")
    return log.select(
        "path",
        f["attempt"].alias("final_attempt"),
        f["device"].alias("device"),
        f["outcome"].alias("outcome"),
        f["model_name"].alias("model_name"),
        f["run_at"].alias("run_at"),
        F.size(F.array_distinct(F.transform("log", lambda a: a["attempt"]))).cast("bigint").alias("attempts"),
        F.exists("log", lambda a: a["outcome"] == "oom").alias("had_oom"),
    )


def _chosen(use: str) -> Column:
    if use == "final":
        return F.col("final")
    if use == "first":
        return F.col("first")
    raise ValueError(f"unknown attempt choice {use!r}")


def status_for(attempt: Column, previous: Column, boxed: bool) -> Column:
    """Record status from the producing attempt: box rows when `boxed`, else the -1 row."""
    outcome = attempt["outcome"]
    after_oom = F.coalesce(previous["outcome"] == "oom", F.lit(False))
    ok_value = F.lit(STATUS_OK) if boxed else attempt["device"]
    return (
        F.when((outcome == "ok") & after_oom, F.lit(STATUS_FALLBACK))
        .when(outcome == "ok", ok_value)
        .when((outcome == "error") & after_oom, F.lit(STATUS_FALLBACK_FAILED))
        .when(outcome == "unavailable", F.lit(STATUS_UNAVAILABLE))
        .when(outcome == "oom", F.lit(STATUS_OOM))
        .otherwise(F.lit(STATUS_ERROR))
    )


def kept_boxes(log: DataFrame, raw: DataFrame, threshold: float = DEFAULT_THRESHOLD, use: str = "final") -> DataFrame:
    """Boxes of the chosen ok attempt scoring at least `threshold`, numbered 0.. by det_index.

    Columns: path, det_index, detection_id, label, conf, bbox, xmin, ymin, xmax, ymax.
    A null confidence never passes. The join is on path alone so that the numbering window reuses the
    join's partitioning.
    """
    chosen = _chosen(use)
    ok = log.filter(chosen["outcome"] == "ok").select("path", chosen["attempt"].alias("_attempt"))
    # The attempt match is written as a difference so that Catalyst keeps it as a residual condition
    # instead of a second join key: the join then shuffles on path alone, the log side (already grouped
    # by path) is not shuffled again, and the numbering window below needs no exchange of its own.
    boxes = (
        raw.filter(F.col("confidence") >= F.lit(threshold))
        .join(ok, (raw["path"] == ok["path"]) & ((raw["attempt"] - ok["_attempt"]) == 0))
        .drop(ok["path"])
    )
    order = Window.partitionBy("path").orderBy("det_index")
    return boxes.select(
        "path",
        "det_index",
        (F.row_number().over(order) - 1).cast("int").alias("detection_id"),
        box_label().alias("label"),
        F.col("confidence").alias("conf"),
        truncated_box().alias("bbox"),
        "xmin", "ymin", "xmax", "ymax",
    )


def detection_records(log: DataFrame, boxes: DataFrame, use: str = "final") -> DataFrame:
    """One row per kept box, or one -1 row (null det_index, label, conf, bbox) for an image with none.

    Adds status and yolo_error. Every path of the log has max(1, kept boxes) rows.
    """
    chosen = _chosen(use)
    joined = log.join(boxes.drop("xmin", "ymin", "xmax", "ymax"), "path", "left")
    boxed = F.col("detection_id").isNotNull()
    return joined.select(
        "path",
        F.coalesce("detection_id", F.lit(-1)).cast("int").alias("detection_id"),
        "det_index",
        "label",
        "conf",
        "bbox",
        F.when(boxed, status_for(chosen, F.col("previous"), True))
        .otherwise(status_for(chosen, F.col("previous"), False)).alias("status"),
        "yolo_error",
        chosen["outcome"].alias("outcome"),
        chosen["error_text"].alias("attempt_error"),
    )


def number_detections(runs: DataFrame, raw: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Number each image's kept boxes from 0, or give one -1 row when it has none."""
    log = attempt_log(runs)
    recs = detection_records(log, kept_boxes(log, raw, threshold))
    return recs.select("path", "detection_id", "det_index")


def record_status(runs: DataFrame, raw: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per image: whether it has kept boxes, its status and the detector error messages."""
    log = attempt_log(runs)
    final = F.col("final")
    scored = (
        raw.filter(F.col("confidence") >= F.lit(threshold))
        .groupBy("path").agg(F.collect_set("attempt").alias("_scored"))
    )
    j = log.join(scored, "path", "left")
    has = (final["outcome"] == "ok") & F.coalesce(F.array_contains("_scored", final["attempt"]), F.lit(False))
    return j.select(
        "path",
        has.alias("has_detections"),
        F.when(has, status_for(final, F.col("previous"), True))
        .otherwise(status_for(final, F.col("previous"), False)).alias("status"),
        "yolo_error",
    )


def detect_objects_from_log(runs: DataFrame, raw: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Replay logged detector answers: per image, its kept boxes as (label, conf, bbox), status and error."""
    log = attempt_log(runs)
    boxes = kept_boxes(log, raw, threshold)
    per_image = boxes.groupBy("path").agg(
        F.array_sort(F.collect_list(F.struct("detection_id", "label", "conf", "bbox"))).alias("_boxes"))
    j = log.join(per_image, "path", "left")
    has = F.coalesce(F.size("_boxes") > 0, F.lit(False))
    dets = F.transform(F.coalesce("_boxes", F.array()), lambda b: F.struct(
        b["label"].alias("label"), b["conf"].alias("conf"), b["bbox"].alias("bbox")))
    return j.select(
        "path",
        dets.cast("array<struct<label:string,conf:double,bbox:array<int>>>").alias("detections"),
        F.when(has, status_for(F.col("final"), F.col("previous"), True))
        .otherwise(status_for(F.col("final"), F.col("previous"), False)).alias("status"),
        "yolo_error",
    )


def normalize_boxes(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Every raw box as an integer box, a label and the crop window clamped to the logged image size."""
    latest = F.max(F.struct(*_ATTEMPT_FIELDS[1:]))  # the attempt's latest logged row
    sizes = runs.groupBy("path", "attempt").agg(latest.alias("_r")).select(
        "path", "attempt", F.col("_r.image_width").alias("_w"), F.col("_r.image_height").alias("_h"))
    j = raw.join(sizes, ["path", "attempt"], "left")
    bbox = truncated_box()
    return j.select(
        "path", "attempt", "det_index",
        box_label().alias("label"),
        F.col("confidence").alias("conf"),
        bbox.alias("bbox"),
        clamped_window(bbox, F.col("_w"), F.col("_h")).alias("crop_box"),
    )


def box_overlays(boxes: DataFrame) -> DataFrame:
    """Drawing geometry of kept boxes: origin, size (may be zero or negative) and label anchor."""
    b = F.col("bbox")
    return boxes.select(
        "path", "detection_id", "label",
        b[0].alias("x"), b[1].alias("y"),
        (b[2] - b[0]).alias("w"), (b[3] - b[1]).alias("h"),
        b[0].alias("anchor_x"),
        F.greatest(b[1] - 6, F.lit(0)).alias("anchor_y"),
    )


def distinct_detected_images(records: DataFrame) -> DataFrame:
    """Distinct images with at least one real detection (detection_id >= 0) and their count."""
    return (records.filter(F.col("detection_id") >= 0)
            .groupBy("path").agg(F.count(F.lit(1)).alias("n_detections")))
