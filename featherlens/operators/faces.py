"""Face emotion output joined to crops."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featherlens.functions.emotions import dominant_emotion


def first_faces(faces: DataFrame) -> DataFrame:
    """Per (path, det_index): the score map of face 0 and whether the model raised on that crop."""
    return faces.groupBy("path", "det_index").agg(
        F.min_by(F.when(F.col("face_index") == 0, F.col("emotions")),
                 F.when(F.col("face_index") == 0, F.to_json("emotions"))).alias("emotions"),
        F.max(F.col("error").isNotNull()).alias("_err"),
    ).select("path", "det_index", "emotions", F.when(F.col("_err"), F.lit(True)).alias("fer_error"))


def face_emotions(crops: DataFrame, faces: DataFrame) -> DataFrame:
    """One row per box with a crop: first face's scores, dominant emotion and error flag."""
    with_crop = crops.filter(F.col("has_crop")).select("path", "detection_id", "det_index")
    j = with_crop.join(first_faces(faces), ["path", "det_index"], "left")
    return j.select("path", "detection_id", "emotions", dominant_emotion("emotions").alias("dominant_emotion"),
                    "fer_error")


def dominant_emotions(faces: DataFrame) -> DataFrame:
    """Dominant emotion of every face row."""
    return faces.select("path", "det_index", "face_index", dominant_emotion("emotions").alias("dominant_emotion"))
