"""Re-filing a nested image tree as <group>/<basename>: a manifest and a copy that never deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featherlens.functions.paths import basename, is_image_path, normalize_group_name, sub_dirs
from featherlens.sources.files import write_files


def flatten_manifest(files: DataFrame, root: str = "/data/images_flat", aliases: dict[str, str] | None = None,
                     marker: str = "images") -> DataFrame:
    """One row per image under '/<marker>/': its cleaned group, destination path and a collision flag.

    The group is the first directory below the marker whose cleaned name is not ''; files with none, or
    directly under the marker, are left out. `collides` is true when another kept file has the same
    destination (counted by a grouped aggregation, so a repeated name is one small group).
    """
    kept = files.filter(F.instr("path", f"/{marker}/") > 0).filter(is_image_path("path", ignore_case=True))
    cleaned = F.transform(sub_dirs("path", marker), lambda d: normalize_group_name(d, aliases))
    named = kept.select("path", F.get(F.filter(cleaned, lambda d: d != ""), 0).alias("subreddit"),
                        *[c for c in files.columns if c == "content"])
    named = named.filter(F.col("subreddit").isNotNull())
    named = named.withColumn("dest_path", F.concat(F.lit(root.rstrip("/") + "/"), F.col("subreddit"), F.lit("/"),
                                                   basename("path")))
    counts = named.groupBy("dest_path").agg(F.count(F.lit(1)).alias("_n"))
    return named.join(counts, "dest_path").withColumn("collides", F.col("_n") > 1).drop("_n")


def copy_flattened(manifest: DataFrame) -> None:
    """Copy each file's bytes to its destination (the first path wins a collision); sources stay untouched."""
    first = manifest.filter(~F.col("collides")).unionByName(
        manifest.filter(F.col("collides")).groupBy("dest_path").agg(
            F.min_by("content", "path").alias("content"), F.min("path").alias("path")),
        allowMissingColumns=True)
    write_files(first.select("dest_path", "content"), "dest_path")


def skip_loaded_groups(incoming: DataFrame, loaded: DataFrame, group_col: str = "subreddit") -> DataFrame:
    """Incoming rows whose group is not already loaded (exact name comparison)."""
    return incoming.join(loaded.select(group_col).distinct(), group_col, "left_anti")
