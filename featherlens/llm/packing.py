"""Packing documents into token sequences of one length with hardly any padding.

Every document is encoded, closed with an end id and cut into pieces of at most one sequence. Which pieces share a
sequence is decided on the histogram of piece lengths alone: shallow combinations of lengths that fill a sequence
exactly are enumerated, a non-negative least-squares fit says how often to use each, the counts are rounded down,
and what is left is packed greedily, the longest piece first. The plan has a few thousand lines at most, however
many pieces there are; each piece then finds its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import os
from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from featherlens.llm.hashing import text_slices
from featherlens.llm.tables import read, texts
from featherlens.llm.tokens import encoder, ids_crc32
from featherlens.session import ship_package, stored

#: Pieces of one length that are ranked in one task, about.
RANKED_TOGETHER = 100_000
FIT_STEPS = 200


def fit_counts(histogram: np.ndarray, size: int) -> list[tuple[tuple[int, int], tuple[int, int], int]]:
    """Combinations `m pieces of length a and one of length b` with m * a + b = size, and how often to use each.

    histogram[n] counts the pieces of length n. Repeats minimise the squared difference from the histogram over
    non-negative numbers (multiplicative updates keep them so) and are rounded down.
    """
    lengths = np.flatnonzero(histogram)
    a = np.concatenate([np.full(size // n, n) for n in lengths]) if len(lengths) else np.zeros(0, int)
    m = np.concatenate([np.arange(1, size // n + 1) for n in lengths]) if len(lengths) else np.zeros(0, int)
    b = size - m * a
    usable = (m <= histogram[a]) & ((b == 0) | (histogram[b] > 0)) & ((m > 1) | (a >= b))
    a, m, b = a[usable], m[usable], b[usable]
    one = (b > 0).astype(float)
    goal = histogram.astype(float)
    pull = m * goal[a] + one * goal[b]
    x = np.full(len(a), goal.sum() / max(len(a), 1))
    for _ in range(FIT_STEPS):
        made = np.bincount(a, m * x, size + 1) + np.bincount(b, one * x, size + 1)
        x *= pull / np.maximum(m * made[a] + one * made[b], 1e-12)
    order = np.argsort(-x, kind="stable")
    return [((int(a[k]), int(m[k])), (int(b[k]), int(b[k] > 0)), int(x[k])) for k in order if x[k] >= 1]


def plan_sequences(histogram: np.ndarray, size: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """(repeats, [(length, how many)]) so that every piece is used once and no sequence exceeds `size`."""
    left = histogram.astype(np.int64).copy()
    plan = []

    def use(parts: list[tuple[int, int]], repeats: int) -> None:
        for length, count in parts:
            left[length] -= count * repeats
        plan.append((repeats, parts))

    if left[size]:
        use([(size, 1)], int(left[size]))
    for one, other, repeats in fit_counts(left, size):
        parts = [(length, count) for length, count in (one, other) if count]
        if len(parts) == 2 and one[0] == other[0]:
            parts = [(one[0], one[1] + 1)]
        repeats = min([repeats, *(int(left[length]) // count for length, count in parts)])
        if repeats:
            use(parts, repeats)
    lengths = np.flatnonzero(left).tolist()
    while lengths:
        gap, parts = size, []
        at = len(lengths)
        while at and (at := bisect_right(lengths, gap, 0, at)):
            length = lengths[at - 1]
            count = min(gap // length, int(left[length]))
            parts.append((length, count))
            gap -= count * length
            at -= 1
        use(parts, min(int(left[length]) // count for length, count in parts))
        for length, _ in parts:
            if not left[length]:
                lengths.remove(length)
    return plan


def placements(plan: list[tuple[int, list[tuple[int, int]]]]) -> np.ndarray:
    """The plan by length and rank: rows (length, first rank, first sequence, pieces in a sequence, offset), sorted."""
    rows, ranks, sequence = [], {}, 0
    for repeats, parts in plan:
        offset = 0
        for length, count in parts:
            rank = ranks.get(length, 0)
            rows.append((length, rank, sequence, count, offset))
            ranks[length] = rank + repeats * count
            offset += length * count
        sequence += repeats
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def cut_documents(docs: DataFrame, vocabulary: str, size: int, end_id: int) -> DataFrame:
    """Pieces of at most `size` ids: doc_id, start, length, ids_crc32, doc_tokens."""

    def pieces(batches):
        encode = encoder(vocabulary).encode
        for rows, data, offsets in text_slices(batches):
            ids, bounds = encode(data, offsets, end_id)
            tokens = np.diff(bounds)
            counts = -(-tokens // size)
            start = (np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)) * size
            total = np.repeat(tokens, counts)
            length = np.minimum(size, total - start)
            at = np.repeat(bounds[:-1], counts) + start
            yield pa.record_batch({
                "doc_id": rows.column(0).take(pa.array(np.repeat(np.arange(len(tokens)), counts))),
                "start": start, "length": length,
                "ids_crc32": pa.array([ids_crc32(ids[a:a + n]) for a, n in zip(at, length, strict=True)], pa.int64()),
                "doc_tokens": total})

    ship_package(docs.sparkSession)
    return texts(docs).mapInArrow(
        pieces, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def pack_documents(docs: DataFrame, vocabulary: str, size: int = 4096, end_id: int = 2) -> DataFrame:
    """Pack all documents into sequences of at most `size` ids.

    Returns one row per piece: doc_id, start (ids of its document before it), length, ids_crc32, doc_tokens (ids of
    the document with its end id), sequence_id and offset (ids before it in the sequence). Every id of every document
    lies in exactly one piece. A null or empty text is its end id alone; repeated rows are packed once each; columns
    other than doc_id and text are ignored; an empty table gives an empty result.
    """
    pieces = stored(cut_documents(docs, vocabulary, size, end_id), "pieces")
    histogram = np.zeros(size + 1, dtype=np.int64)
    for length, count in pieces.groupBy("length").count().collect():  # at most `size` rows
        histogram[length] = count
    table = placements(plan_sequences(histogram, size))
    cells = max(1, int(histogram.max()) // RANKED_TOGETHER)
    pieces = pieces.withColumn("cell", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(cells)).cast("int"))
    before = Window.partitionBy("length").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    bases = (pieces.groupBy("length", "cell").count()
             .select("length", "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base")))
    inside = F.row_number().over(Window.partitionBy("length", "cell").orderBy("doc_id", "start", "ids_crc32"))
    ranked = (pieces.withColumn("rank", inside.cast("long") - 1).join(bases, ["length", "cell"])
              .withColumn("rank", F.col("rank") + F.col("base")).drop("cell", "base"))
    span = 1 << 40
    keys = table[:, 0] * span + table[:, 1]

    def place(batches):
        for rows in batches:
            length, rank = (rows.column(rows.schema.get_field_index(c)).to_numpy() for c in ("length", "rank"))
            line = table[np.searchsorted(keys, length * span + rank, side="right") - 1]
            nth = rank - line[:, 1]
            kept = rows.drop_columns(["rank"])
            yield pa.record_batch([*kept.columns, pa.array(line[:, 2] + nth // line[:, 3]),
                                   pa.array(line[:, 4] + nth % line[:, 3] * length)],
                                  [*kept.schema.names, "sequence_id", "offset"])

    kept = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    return ranked.select(*kept, "rank").mapInArrow(
        place, ", ".join(f"`{c}` long" for c in [*kept, "sequence_id", "offset"]))


def word_vocabulary() -> str:
    """The file of the word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 4,096 ids of the word-level vocabulary."""
    return pack_documents(read(spark, base_dir, "documents"), word_vocabulary())
