"""Merging a new run's records into an existing feature table, by image."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featherlens.session import stored
from featherlens.sources.stage_tables import GROUP_COLUMN


def distinct_records(records: DataFrame) -> DataFrame:
    """Exact repeated rows counted once (map columns compared through their JSON text)."""
    maps = [f.name for f in records.schema.fields if f.dataType.typeName() == "map"]
    if not maps:
        return records.dropDuplicates()
    keyed = records.withColumns({f"_k_{m}": F.to_json(m) for m in maps})
    keys = [c for c in keyed.columns if c not in maps]
    return keyed.dropDuplicates(keys).drop(*[f"_k_{m}" for m in maps])


def upsert_by_path(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Images present in `new` take exactly their new records; other images keep their existing ones.

    `source` tells which side a row came from. Merging the same new records again gives the same table.
    """
    new_paths = new.select("path").distinct()
    kept = existing.join(new_paths, "path", "left_anti").withColumn("source", F.lit("existing"))
    return kept.unionByName(new.withColumn("source", F.lit("new")), allowMissingColumns=True)


def merge_into_table(path: str, new: DataFrame) -> None:
    """Merge a run's records into the stored table at `path`, which has a folder for each group.

    Only the groups that the new records' images belong to are read and written again; the files of the others stay. An
    image keeps its group between runs, since the group is part of its path. The merged rows are stored aside first, so a
    failure while they are read leaves the table as it was, and merging the same records again changes nothing.
    """
    spark = new.sparkSession
    table = spark.read.schema(new.withColumn("source", F.lit("")).schema).parquet(path)
    group = F.nullif(F.col(GROUP_COLUMN), F.lit(""))  # an empty group is stored like a missing one
    new = stored(new.withColumn(GROUP_COLUMN, group), "new-records")
    touched = new.select(F.col(GROUP_COLUMN).alias("touched")).distinct()
    old = table.join(touched, F.col(GROUP_COLUMN).eqNullSafe(F.col("touched")), "left_semi")
    merged = stored(upsert_by_path(old.drop("source"), new), "merged-records")
    (merged.hint("rebalance", GROUP_COLUMN).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(GROUP_COLUMN).parquet(path))
