"""Per-image feature payloads flattened into record tables (typed columns or string maps).

A record table has one row per record with `path, filename, subreddit` from the stored row and one
column per record field. Flattening is a narrow operation (no shuffle): each stored row expands in
place, so it scales with the table and keeps its partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featherlens.functions.records_json import (
    RECORD_FIELD_NAMES,
    is_object_element,
    object_texts,
    parse_record,
    payload_elements,
    record_as_map,
    records_to_json,
)
from featherlens.functions.text import is_blank

ENVELOPE = ("path", "filename", "subreddit")


def record_texts(stored: DataFrame, payload: str = "payload") -> DataFrame:
    """One row per object element of each stored payload: envelope columns plus `record_json`."""
    texts = object_texts(payload_elements(payload))
    return stored.select(*ENVELOPE, F.explode(texts).alias("record_json"))


def explode_to_columns(stored: DataFrame, payload: str = "payload", fields=RECORD_FIELD_NAMES) -> DataFrame:
    """One typed row per record, one column per known field (absent ones null)."""
    rows = record_texts(stored, payload).select(*ENVELOPE, parse_record(F.col("record_json")).alias("r"))
    return rows.select(*ENVELOPE, *[F.col("r")[f].alias(f) for f in fields])


def explode_to_map(stored: DataFrame, payload: str = "payload") -> DataFrame:
    """One row per record as a string map of its fields, plus the record's JSON."""
    rows = record_texts(stored, payload)
    return rows.select(*ENVELOPE, record_as_map(F.col("record_json")).alias("feat"),
                       F.col("record_json").alias("feat_json"))


def records_json(stored: DataFrame, payload: str = "payload") -> DataFrame:
    """Per stored row: whether the payload is an array, how many records it has, and the records as JSON."""
    elements = payload_elements(payload)
    texts = object_texts(elements)
    return stored.select(
        "path", "stage",
        elements.isNotNull().alias("parsed"),
        F.coalesce(F.size(texts), F.lit(0)).cast("int").alias("n_records"),
        F.coalesce(records_to_json(texts), F.lit("[]")).alias("records_json"),
    )


def stage_json_audit(stored: DataFrame, payload: str = "payload") -> DataFrame:
    """Per stage: rows, null, blank and non-array payloads, empty arrays, skipped and object elements."""
    p = F.col(payload)
    elements = payload_elements(payload)
    n_obj = F.size(F.filter(elements, is_object_element))
    n_all = F.size(elements)
    classified = stored.select(
        "stage",
        p.isNull().alias("is_null"),
        (p.isNotNull() & is_blank(p)).alias("is_blank"),
        elements.isNotNull().alias("is_array"),
        F.when(elements.isNotNull(), n_obj).alias("n_obj"),
        F.when(elements.isNotNull(), n_all - n_obj).alias("n_skip"),
    )
    return classified.groupBy("stage").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("is_null").alias("null_payload"),
        F.count_if("is_blank").alias("blank"),
        F.count_if(~F.col("is_null") & ~F.col("is_blank") & ~F.col("is_array")).alias("not_array"),
        F.count_if(F.col("is_array") & (F.col("n_obj") == 0)).alias("empty_array"),
        F.coalesce(F.sum("n_skip"), F.lit(0)).cast("bigint").alias("skipped_elements"),
        F.coalesce(F.sum("n_obj"), F.lit(0)).cast("bigint").alias("records"),
    )


def unreadable_payloads(stored: DataFrame, payload: str = "payload") -> DataFrame:
    """Quarantine: stored rows whose payload is not a JSON array, with their path and the reason."""
    p = F.col(payload)
    reason = (F.when(p.isNull(), "null").when(is_blank(p), "blank").otherwise("not_array"))
    return stored.filter(payload_elements(payload).isNull()).select("path", "stage", reason.alias("reason"), p)
