"""The analysis run over a record table: counts, coverage, embedding health, summary and an annotation sample.

Each report is a distributed aggregation; only its one-row (or top-k) result reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featherlens.functions.text import has_text
from featherlens.operators import reports as rp
from featherlens.sources.csv import CSV_WRITE_OPTIONS

ANNOTATION_COLUMNS = ("filename", "label", "ocr_text", "ocr_global_text")


def annotation_sample(records: DataFrame, n: int = 500) -> DataFrame:
    """The first n records by (path, detection_id) whose crop text is not blank."""
    return (records.filter(has_text("ocr_text")).orderBy("path", "detection_id").limit(n)
            .select("path", "detection_id", *ANNOTATION_COLUMNS))


def export_annotation_sample(records: DataFrame, path: str, n: int = 500) -> DataFrame:
    """Write the annotation sample as CSV (header filename, label, ocr_text, ocr_global_text).

    Nothing is written when no record qualifies. Returns the sample.
    """
    sample = annotation_sample(records, n).persist()
    if sample.limit(1).count() > 0:
        (sample.select(*ANNOTATION_COLUMNS).coalesce(1).write.mode("overwrite")
         .options(**CSV_WRITE_OPTIONS).csv(path))
    return sample


def _long(df: DataFrame, report: str) -> DataFrame:
    cols = df.columns
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(report).alias("report"), F.lit(c).alias("metric"), F.col(c).cast("string").alias("value"))
        for c in cols])).alias("m")).select("m.*")


def feature_report(records: DataFrame, source_used: str, annotation_path: str | None = None,
                   top_k: int = 15) -> DataFrame:
    """All analysis reports of one record table as (report, metric, value) rows."""
    parts = [
        records.sparkSession.createDataFrame([("source", "source_used", source_used)], "report string, metric string, value string"),
        _long(rp.error_counts(records), "error_counts"),
        _long(rp.ocr_coverage(records), "ocr_coverage"),
        _long(rp.embedding_health(records).withColumn("dims", F.to_json("dims")), "embedding_health"),
        _long(rp.run_summary(records), "run_summary"),
        _long(rp.confidence_stats(records), "confidence_stats"),
        rp.status_counts(records).select(F.lit("status_counts").alias("report"),
                                         F.coalesce("status", F.lit("<<NA>>")).alias("metric"),
                                         F.col("n").cast("string").alias("value")),
        rp.top_labels(records, top_k).select(F.lit("top_labels").alias("report"), F.col("label").alias("metric"),
                                             F.col("n").cast("string").alias("value")),
    ]
    if annotation_path is not None:
        sample = export_annotation_sample(records, annotation_path)
        parts.append(sample.agg(F.count(F.lit(1)).cast("string").alias("value")).select(
            F.lit("annotation_sample").alias("report"), F.lit("rows").alias("metric"), "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
