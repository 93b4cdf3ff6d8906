"""File-level operators over a binary file listing (path, modification_time, length, content)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featherlens.session import stored


def duplicate_files(files: DataFrame) -> DataFrame:
    """Files whose bytes equal another file's: content MD5, number of copies and the smallest path among them.

    The content is hashed where it is read and the small (path, md5) table is stored, so the bytes are
    scanned once: the digest groups (partial aggregation, so a digest shared by a third of all files is
    still one small row per task) and the join back for the member rows both read the stored table.
    """
    hashed = stored(files.filter(F.length("content") > 0).select("path", F.md5("content").alias("content_md5")),
                    "content-digests")
    groups = (hashed.groupBy("content_md5")
              .agg(F.count(F.lit(1)).alias("copies"), F.min("path").alias("first_path"))
              .filter(F.col("copies") >= 2))
    return hashed.join(groups, "content_md5").select("path", "content_md5", "copies", "first_path")
