"""OCR output as text: tokens joined per image or crop, coverage filters and token listings.

Tokens of one (path, det_index) are gathered in one aggregation; the group is bounded by what the OCR
model reads from a single image or crop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featherlens.functions.text import has_text, join_tokens, strip_ws


def token_texts(tokens: DataFrame) -> DataFrame:
    """One row per distinct (path, det_index): joined text of the non-error tokens, stripped text, error flag.

    det_index null means the whole image. `tokens` (text, conf) in reading order and the first error
    message are kept for callers that need them.
    """
    ok = F.col("error").isNull()
    g = tokens.groupBy("path", "det_index").agg(
        F.collect_list(F.when(ok, F.struct("token_index", "text", F.col("confidence").alias("conf")))).alias("_toks"),
        F.max(~ok).alias("has_error"),
        F.min(F.when(~ok, F.col("error"))).alias("error"),
    )
    toks = F.array_sort("_toks")
    text = join_tokens(toks)
    return g.select(
        "path", "det_index",
        text.alias("text"),
        strip_ws(text).alias("stripped_text"),
        "has_error",
        F.transform(toks, lambda t: F.struct(t["text"].alias("text"), t["conf"].alias("conf"))).alias("tokens"),
        "error",
    )


def join_ocr_tokens(tokens: DataFrame) -> DataFrame:
    return token_texts(tokens).select("path", "det_index", "text", "stripped_text", "has_error")


def filter_has_text(texts: DataFrame, column: str = "text") -> DataFrame:
    """Keep rows whose text is non-empty after stripping all Unicode whitespace (text itself unchanged)."""
    return texts.filter(has_text(column))


def ocr_images(images: DataFrame, tokens: DataFrame) -> DataFrame:
    """Whole-image OCR per image: tokens (text, conf) in reading order, joined text, error message."""
    whole = token_texts(tokens.filter(F.col("det_index").isNull())).drop("det_index")
    j = images.select("path").join(whole, "path", "left")
    return j.select(
        "path",
        F.coalesce("tokens", F.array().cast("array<struct<text:string,conf:double>>")).alias("tokens"),
        F.coalesce("text", F.lit("")).alias("text"),
        "error",
    )


def ocr_crops(crops: DataFrame, tokens: DataFrame) -> DataFrame:
    """Crop OCR per kept box (path, detection_id, det_index, has_crop): '' without crop, tokens or text."""
    per_box = token_texts(tokens.filter(F.col("det_index").isNotNull())).select("path", "det_index", "text")
    j = crops.select("path", "detection_id", "det_index", "has_crop").join(per_box, ["path", "det_index"], "left")
    return j.select("path", "detection_id",
                    F.when(F.col("has_crop"), F.coalesce("text", F.lit(""))).otherwise(F.lit("")).alias("ocr_text"))


def ocr_token_confidence(tokens: DataFrame) -> DataFrame:
    """Every token without error, with its confidence rounded half up to two places."""
    return tokens.filter(F.col("error").isNull()).select(
        "path", "det_index", "token_index", "text", F.round("confidence", 2).alias("conf2"))
