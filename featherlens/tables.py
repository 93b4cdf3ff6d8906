"""Input tables of the feature corpus, with the explicit schemas every job reads them with.

Reading with a fixed schema keeps jobs independent of Parquet type inference and lets Spark prune
columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    # One row per file of a recursive binary scan of the image root.
    "image_files": "path string, modification_time timestamp, length bigint, content binary",
    # The post metadata CSV, every column as text.
    "post_metadata": (
        "filename string, subreddit string, post_title string, score string, num_comments string, "
        "upvote_ratio string, created_utc string, author string"
    ),
    # One row per detector attempt on an image.
    "detector_runs": (
        "path string, attempt int, model_name string, device string, outcome string, error_text string, "
        "image_width int, image_height int, run_at timestamp"
    ),
    # Detector output: one row per box of an ok attempt.
    "raw_detections": (
        "path string, attempt int, det_index int, xmin double, ymin double, xmax double, ymax double, "
        "confidence double, class_id int, name string"
    ),
    "detector_classes": "class_id int, name string",
    # OCR output: one row per token (det_index null = whole image).
    "ocr_tokens": (
        "path string, det_index int, token_index int, box array<array<int>>, text string, "
        "confidence double, error string"
    ),
    # Face emotion output: one row per face found in a crop.
    "face_scores": (
        "path string, det_index int, face_index int, face_box array<int>, emotions map<string,double>, "
        "error string"
    ),
    # Text encoder output: one row per feature record.
    "record_embeddings": (
        "path string, detection_id int, model_name string, embedding array<float>, encoded_at timestamp"
    ),
    # Stored per-image feature payloads of earlier runs.
    "stage_dumps": (
        "path string, filename string, subreddit string, stage string, payload string, written_at timestamp"
    ),
}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read `<base_dir>/<name>.parquet` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_as_stored(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read `<base_dir>/<name>.parquet` with the columns that the file itself has, for checks of its header."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


class CorpusTables:
    """Lazy accessors for the input tables in one directory."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
