"""Token ids of a corpus as ORC files in document order.

ORC suits this data: integers are run-length and delta encoded, each stripe can be read by a task of its own, and
row indexes with a Bloom filter on doc_id let a reader skip what it does not want.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from featherlens.llm.hashing import text_slices
from featherlens.llm.tables import read, texts
from featherlens.llm.tokens import encoder, ids_crc32
from featherlens.session import ship_package, work_dir

SCHEMA = "doc_id long, part int, part_start long, n_tokens int, ids array<int>"


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int = 0) -> None:
    """Encode every text, close it with `end_id` and write the ids to ORC files in ascending doc_id order.

    Files follow each other by `part`; part_start counts the ids before a document in its part. A null or empty text
    is its end id alone. A null doc_id comes first, repeated rows stay, other columns are ignored.
    """

    def encoded(batches):
        encode, part, at = encoder(vocabulary).encode, TaskContext.get().partitionId(), 0
        for rows, data, offsets in text_slices(batches):
            ids, bounds = encode(data, offsets, end_id)
            yield pa.record_batch({
                "doc_id": rows.column(0), "part": np.full(len(rows), part, np.int32), "part_start": at + bounds[:-1],
                "n_tokens": np.diff(bounds).astype(np.int32),
                "ids": pa.ListArray.from_arrays(bounds.astype(np.int32), ids.view(np.int32))})
            at += int(bounds[-1])

    ship_package(docs.sparkSession)
    ordered = texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (ordered.mapInArrow(encoded, SCHEMA).write
     .option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", "0.01")
     .option("orc.row.index.stride", "1000").orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents, one row each; a filter on doc_id prunes stripes and row groups."""
    return spark.read.schema(SCHEMA).orc(path)


def token_index(files: DataFrame) -> DataFrame:
    """Where each stored document starts: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""

    def checked(batches):
        for rows in batches:
            lists = rows.column(3)
            ids, bounds = lists.values.to_numpy(), lists.offsets.to_numpy()
            sums = [ids_crc32(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.record_batch([*rows.columns[:3], pa.array(np.diff(bounds).astype(np.int64)),
                                   pa.array(sums, pa.int64())],
                                  ["doc_id", "part", "part_start", "n_tokens", "ids_crc32"])

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    parts = (files.groupBy("part").agg(F.sum("n_tokens").alias("total"))
             .select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base")))
    rows = files.select("doc_id", "part", "part_start", "ids").mapInArrow(
        checked, "doc_id long, part int, part_start long, n_tokens long, ids_crc32 long")
    return rows.join(parts, "part").select(
        "doc_id", (F.col("base") + F.col("part_start")).alias("start"), "n_tokens", "ids_crc32")


def stored_token_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token files (byte-level vocabulary in TOKENIZER_DIR), read them back and index them."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = f"{work_dir(spark, 'token-files')}/ids"
    write_token_files(read(spark, base_dir, "documents"), path, vocabulary)
    return token_index(read_token_files(spark, path))
