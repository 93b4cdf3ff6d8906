"""Reports over record tables: counts, coverage, embedding health, summaries and per-group profiles.

Every report is a single aggregation (or one per stage) that Spark computes with map-side partial
aggregation, so only one small row per partition and group crosses the network. Denominators are all
record rows, -1 and error rows included.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featherlens.functions.paths import group_dir
from featherlens.functions.text import has_text
from featherlens.functions.vectors import is_valid_embedding

log = logging.getLogger(__name__)

# Label used for records without one in label rankings.
MISSING_LABEL = "<<NA>>"


def _col_or_null(df: DataFrame, name: str, dtype: str = "string"):
    return F.col(name) if name in df.columns else F.lit(None).cast(dtype)


def status_counts(records: DataFrame) -> DataFrame:
    return records.groupBy("status").agg(F.count(F.lit(1)).alias("n"))


def error_counts(records: DataFrame) -> DataFrame:
    return records.agg(F.count(_col_or_null(records, "error")).alias("n_error"),
                       F.count(_col_or_null(records, "yolo_error")).alias("n_yolo_error"))


def error_rows(records: DataFrame, n_error: int = 5, n_yolo: int = 3) -> DataFrame:
    """The first records (by path, detection_id) with an error, and the first with a detector error."""
    cols = ["path", "detection_id", "filename", "status"]
    errs = (records.filter(F.col("error").isNotNull()).orderBy("path", "detection_id").limit(n_error)
            .select(F.lit("error").alias("kind"), *cols, F.col("error").alias("message")))
    yolo = (records.filter(F.col("yolo_error").isNotNull()).orderBy("path", "detection_id").limit(n_yolo)
            .select(F.lit("yolo_error").alias("kind"), *cols, F.col("yolo_error").alias("message")))
    return errs.unionByName(yolo)


def top_labels(records: DataFrame, k: int = 15) -> DataFrame:
    """The k most frequent labels (null counted as its own value), by count then label."""
    counts = records.groupBy(F.coalesce("label", F.lit(MISSING_LABEL)).alias("label")).agg(
        F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n"), "label").limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.desc("n"), "label")).cast("int").alias("rank"),
                      "label", "n")


def confidence_stats(records: DataFrame) -> DataFrame:
    """Mean, exact median, min, max and count of usable confidences (null and NaN left out).

    The median comes from `exact_median`, which narrows a value histogram pass by pass instead of
    holding every distinct value in one aggregation buffer.
    """
    from featherlens.operators.selection import exact_median

    c = F.col("conf").try_cast("double")
    usable = records.select(c.alias("c")).filter(F.col("c").isNotNull() & ~F.isnan("c"))
    median = exact_median(usable, "c")
    agg = usable.agg(F.avg("c").alias("mean"), F.min("c").alias("min"), F.max("c").alias("max"),
                     F.count("c").alias("n"))
    return agg.select("mean", F.lit(median).cast("double").alias("median"), "min", "max", "n")


def ocr_coverage(records: DataFrame) -> DataFrame:
    agg = records.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(has_text(_col_or_null(records, "ocr_text"))).alias("n_ocr_text"),
        F.count_if(has_text(_col_or_null(records, "ocr_global_text"))).alias("n_global_text"),
    )
    return agg.select("rows", "n_ocr_text", F.try_divide("n_ocr_text", "rows").alias("share_ocr_text"),
                      "n_global_text", F.try_divide("n_global_text", "rows").alias("share_global_text"))


def embedding_health(records: DataFrame) -> DataFrame:
    """Distinct lengths, count and share of usable vectors, and a flag when records exist but none is usable."""
    emb = _col_or_null(records, "embedding", "array<float>")
    agg = records.agg(
        F.array_sort(F.collect_set(F.size(emb).cast("int"))).alias("_dims"),
        F.count_if(emb.isNotNull()).alias("_n_nonnull"),
        F.count_if(is_valid_embedding(emb)).alias("n_valid"),
        F.count(F.lit(1)).alias("_rows"),
    )
    out = agg.select(
        F.filter("_dims", lambda d: d >= 0).alias("dims"),
        "n_valid",
        F.try_divide("n_valid", "_rows").alias("share_valid"),
        ((F.col("_rows") > 0) & (F.col("n_valid") == 0)).alias("all_zero"),
    )
    return out


def run_summary(records: DataFrame) -> DataFrame:
    """Images, records, error rows, crop text share and usable embedding share of a feature run."""
    agg = records.agg(
        F.count_distinct("path").alias("images"),
        F.count(F.lit(1)).alias("records"),
        F.count(_col_or_null(records, "error")).alias("error_rows"),
        F.count_if(has_text(_col_or_null(records, "ocr_text"))).alias("_ocr"),
        F.count_if(is_valid_embedding(_col_or_null(records, "embedding", "array<float>"))).alias("_emb"),
    )
    return agg.select("images", "records", "error_rows",
                      F.try_divide("_ocr", "records").alias("ocr_share"),
                      F.try_divide("_emb", "records").alias("embedding_share"))


def group_feature_profile(records: DataFrame) -> DataFrame:
    """Per group: images, records, detections, person detections, mean detection confidence, faces."""
    det = F.col("detection_id") >= 0
    return records.groupBy("subreddit").agg(
        F.count_distinct("path").alias("images"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(det).alias("detections"),
        F.count_if(F.col("label") == "person").alias("persons"),
        F.avg(F.when(det, F.col("conf"))).alias("mean_conf"),
        F.count_if(F.col("emotions").isNotNull()).alias("faces"),
    )


def emotion_by_group(records: DataFrame) -> DataFrame:
    """How often each dominant emotion occurs per group, and its share of the group's faces."""
    counts = (records.filter(F.col("dominant_emotion").isNotNull())
              .groupBy("subreddit", "dominant_emotion").agg(F.count(F.lit(1)).alias("n")))
    total = F.sum("n").over(Window.partitionBy("subreddit"))
    return counts.select("subreddit", "dominant_emotion", "n", (F.col("n") / total).alias("share"))


def label_share_by_group(boxes: DataFrame) -> DataFrame:
    """Per group and label: kept boxes, images showing the label, and the label's share of the group's boxes.

    One aggregation over (group, label); the group total is a window over the aggregated rows, which are
    at most one per label the detector knows, so no group is ever large in that window.
    """
    counts = (boxes.withColumn("subreddit", group_dir("path")).groupBy("subreddit", "label")
              .agg(F.count(F.lit(1)).alias("boxes"), F.count_distinct("path").alias("images")))
    total = F.sum("boxes").over(Window.partitionBy("subreddit"))
    return counts.select("subreddit", "label", "boxes", "images", (F.col("boxes") / total).alias("share"))


def color_profile_by_label(records: DataFrame) -> DataFrame:
    """Average crop colour per label over records with a crop."""
    return (records.filter(F.col("r_mean").isNotNull()).groupBy("label").agg(
        F.count(F.lit(1)).alias("n"), F.avg("r_mean").alias("r_mean"), F.avg("g_mean").alias("g_mean"),
        F.avg("b_mean").alias("b_mean"), F.avg("v_mean").alias("v_mean")))


def label_distinct_images(boxes: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per label: exact box count and an approximate count of distinct images (HyperLogLog++)."""
    return boxes.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_boxes"),
        F.approx_count_distinct("path", rsd=relative_sd).cast("double").alias("approx_images"))


def label_confidence_quantiles(boxes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per label: exact box count and approximate median and 90th percentile of confidence."""
    q = F.percentile_approx("conf", [0.5, 0.9], accuracy)
    return boxes.groupBy("label").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "label", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def stage_funnel(images: DataFrame, vision: DataFrame, text: DataFrame, final: DataFrame) -> DataFrame:
    """Images through the stages: source files and groups, vision records, text records, final rows."""
    null_l = F.lit(None).cast("bigint")
    null_d = F.lit(None).cast("double")
    source = images.agg(
        F.lit("source").alias("stage"), F.count(F.lit(1)).alias("images"), null_l.alias("rows"),
        F.count_distinct(F.when(F.col("subreddit") != "", F.col("subreddit"))).alias("groups"),
        null_l.alias("labels"), null_d.alias("ok_share"), null_d.alias("text_share"))
    vis = vision.agg(
        F.lit("vision").alias("stage"), F.count_distinct("path").alias("images"), F.count(F.lit(1)).alias("rows"),
        null_l.alias("groups"), F.count_distinct("label").alias("labels"),
        F.try_divide(F.count_if(F.col("status") == "ok"), F.count(F.lit(1))).alias("ok_share"),
        null_d.alias("text_share"))
    txt = text.agg(
        F.lit("text").alias("stage"), F.count_distinct("path").alias("images"), F.count(F.lit(1)).alias("rows"),
        null_l.alias("groups"), null_l.alias("labels"), null_d.alias("ok_share"),
        F.try_divide(F.count_if(has_text("ocr_text") | has_text("ocr_global_text")), F.count(F.lit(1)))
        .alias("text_share"))
    fin = final.agg(
        F.lit("final").alias("stage"), F.count_distinct("path").alias("images"), F.count(F.lit(1)).alias("rows"),
        null_l.alias("groups"), null_l.alias("labels"), null_d.alias("ok_share"), null_d.alias("text_share"))
    return source.unionByName(vis).unionByName(txt).unionByName(fin)


def ocr_audit(table: DataFrame) -> DataFrame:
    """Rows, distinct images, empty texts and metadata misses of the OCR-with-metadata table."""
    miss = F.col("_matched").isNull() if "_matched" in table.columns else F.col("post_title").isNull()
    return table.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("path").alias("images"),
                     F.count_if(F.col("extracted_text") == "").alias("empty_text"),
                     F.count_if(miss).alias("metadata_misses"))
