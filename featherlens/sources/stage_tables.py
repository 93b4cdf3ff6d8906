"""Stored stage tables: Parquet partitioned by group, read back with a fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featherlens.operators.records import explode_to_columns

GROUP_COLUMN = "subreddit"


def write_partitioned(df: DataFrame, path: str, group_col: str = GROUP_COLUMN) -> None:
    """Overwrite `path` with Parquet, one directory per group value ('' and null share the default one).

    Rows are gathered by group first, so a group gets few files; Spark splits the share of a large group over tasks.
    """
    df.hint("rebalance", group_col).write.mode("overwrite").partitionBy(group_col).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a partitioned table with an explicit schema (the group column stays a string)."""
    return spark.read.schema(schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


LATEST_COLUMNS = ("path", "detection_id", "label", "status", "ocr_text", "ocr_global_text", "embedding")
STORED_SCHEMA = "path string, filename string, payload string, subreddit string"


class NoStageError(FileNotFoundError):
    """None of the stage outputs exists."""


def load_latest_stage(spark: SparkSession, final_path: str, stage_b_path: str, stage_a_path: str,
                      final_schema: str) -> DataFrame:
    """Records of the most advanced stored output: final table, else text stage, else vision stage.

    Raw stage tables (path, filename, payload, subreddit) are flattened on the fly; fields a stage lacks
    come back as typed nulls. `source_used` names the table read.
    """
    if path_exists(spark, final_path):
        records = spark.read.schema(final_schema).parquet(final_path)
        used = "final"
    elif path_exists(spark, stage_b_path):
        records = explode_to_columns(spark.read.schema(STORED_SCHEMA).parquet(stage_b_path))
        used = "stage_b"
    elif path_exists(spark, stage_a_path):
        records = explode_to_columns(spark.read.schema(STORED_SCHEMA).parquet(stage_a_path))
        used = "stage_a"
    else:
        raise NoStageError(f"no stage output at {final_path}, {stage_b_path} or {stage_a_path}")
    return records.select(F.lit(used).alias("source_used"), *LATEST_COLUMNS)
