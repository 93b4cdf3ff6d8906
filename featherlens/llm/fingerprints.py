"""Document fingerprints by locally consistent parsing.

A text is cut into short phrases at places that depend only on a few neighbouring symbols, each phrase gets a name from
its content, and the names are parsed again, level by level. Equal passages are therefore cut alike and share all names
but those at their edges, wherever they stand. The fingerprint keeps the smallest hashes of a text's names.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featherlens.llm.hashing import BASE, BASE_INVERSE, BYTE_CODES, U, mix, powers, text_slices
from featherlens.llm.tables import read, texts
from featherlens.session import ship_package

#: Levels whose names count: phrases of about 10 and 30 bytes.
LEVELS = (2, 3)
#: Hashes that a fingerprint keeps.
KEPT = 64
#: Most ranges of doc_id in which neighbours are looked for.
MOST_RANGES = 1024


def toss_coins(names: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Labels below 8 that differ between neighbours, from names that do.

    Each round replaces a label by the place of its lowest bit that differs from the left neighbour's, and that bit.
    """
    labels = names
    for _ in range(3):
        before = np.concatenate([labels[:1], labels[:-1]])
        before[opens] = ~labels[opens]  # as if another symbol stood before the first one
        differs = labels ^ before
        lowest = differs & (~differs + differs.dtype.type(1))
        place = np.bitwise_count(lowest - differs.dtype.type(1))
        labels = (place << 1 | ((labels & lowest) != 0)).astype(np.uint8)
    return labels


def joined(names: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One name for each run of names between two starts."""
    sums = np.concatenate([np.zeros(1, U), np.cumsum(names * powers(BASE, len(names)))])
    ends = np.append(starts[1:], len(names))
    return mix((sums[ends] - sums[starts]) * powers(BASE_INVERSE, len(names) + 1)[starts] + (ends - starts).astype(U))


def next_level(names: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases of a sequence of names, and the text each belongs to."""
    new = np.ones(len(names), dtype=bool)
    new[1:] = (names[1:] != names[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)  # a run of one symbol becomes one symbol, else neighbours would not differ
    names, text = joined(names, first), text[first]
    opens = np.ones(len(names), dtype=bool)
    opens[1:] = text[1:] != text[:-1]
    labels = toss_coins(names, opens)
    cut = opens.copy()
    if len(labels) > 2:
        cut[1:-1] |= (labels[1:-1] < labels[:-2]) & (labels[1:-1] < labels[2:]) & ~opens[2:]
    starts = np.flatnonzero(cut)
    return joined(names, starts), text[starts]


def fingerprints(values: list[str]) -> list[np.ndarray]:
    """The fingerprint of each text: at most KEPT ascending 32-bit hashes."""
    out = []
    for rows, data, offsets in text_slices([pa.record_batch({"text": pa.array(values, pa.string())})], max_bytes=1 << 20):
        names, text = BYTE_CODES[data], np.repeat(np.arange(len(rows)), np.diff(offsets))
        kept = []
        for level in range(1, max(LEVELS) + 1):
            if len(names):
                names, text = next_level(names, text)
            if level in LEVELS:
                kept.append(text.astype(U) << U(32) | mix(names + U(level)) >> U(32))
        found = np.unique(np.concatenate(kept))
        edges = np.searchsorted(found, np.arange(len(rows) + 1).astype(U) << U(32))
        hashes = found.astype(np.uint32)
        out += [hashes[a:min(b, a + KEPT)] for a, b in zip(edges[:-1], edges[1:], strict=True)]
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the phrases of two texts that they have in common (0 to 1); two empty texts are alike."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    both, count = np.unique(np.concatenate([a, b]), return_counts=True)
    jaccard = (count[:KEPT] == 2).mean()
    return float(2 * jaccard / (1 + jaccard))


def shown(fingerprint: np.ndarray) -> str:
    """A fingerprint as hexadecimal text."""
    return fingerprint.astype(">u4").tobytes().hex()


def with_next(docs: DataFrame) -> DataFrame:
    """All documents in ranges of descending doc_id: group, extra, doc_id, text.

    The rows of a group lie in one partition, in order. Its last row is extra: the document that follows the group, so
    that every document has its successor right behind it. After the least doc_id follows the greatest.
    """
    ids = docs.select("doc_id")
    count = min(MOST_RANGES, 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    cuts = sorted(set(ids.approxQuantile("doc_id", [k / count for k in range(1, count)], 0.2 / count)))
    group = F.size(F.filter(F.array(*map(F.lit, map(int, cuts))), lambda cut: cut < F.col("doc_id"))) if cuts else F.lit(0)
    heads = sorted(ids.groupBy(group.alias("group")).agg(F.max("doc_id")).collect())  # one row per range
    ahead = {head: heads[(k + 1) % len(heads)][0] for k, (_, head) in enumerate(heads)}
    rows = docs.select(group.cast("int").alias("group"), F.lit(False).alias("extra"), "doc_id", "text")
    if ahead:
        target = F.create_map(*[F.lit(x) for pair in ahead.items() for x in pair])
        rows = rows.unionByName(docs.filter(F.col("doc_id").isin(list(ahead))).select(
            target[F.col("doc_id")].cast("int").alias("group"), F.lit(True).alias("extra"), "doc_id", "text"))
    return rows.repartition("group").sortWithinPartitions("group", "extra", F.desc("doc_id"), F.crc32(F.encode("text", "UTF-8")))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts and of an edited copy of each, with their likeness.

    The edited copy has the last half of its characters replaced by the first ones of the next document in descending
    doc_id order. Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited (likeness of a text
    to its edited copy) and near_next (to the next document). A null text is empty, a null doc_id comes last, other columns
    are ignored; of rows with one doc_id each follows the other.
    """

    def compared(batches):
        held = None
        for rows, _, _ in text_slices(batches, max_bytes=1 << 20):
            group, extra, ids, values = (rows.column(k).to_pylist() for k in range(4))
            prints = fingerprints(values)
            if held:
                group, extra, ids, values, prints = ([old, *new] for old, new in
                                                     zip(held, (group, extra, ids, values, prints), strict=True))
            held = group[-1], extra[-1], ids[-1], values[-1], prints[-1]
            own = [k for k in range(len(ids) - 1) if not extra[k]]
            edited = [values[k][:len(values[k]) - len(values[k]) // 2] + values[k + 1][:len(values[k]) // 2] for k in own]
            changed = fingerprints(edited)
            yield pa.record_batch({
                "doc_id": pa.array([ids[k] for k in own], pa.int64()),
                "n_chars": pa.array([len(values[k]) for k in own], pa.int64()),
                "edited_sha256": pa.array([hashlib.sha256(text.encode()).hexdigest() for text in edited], pa.string()),
                "fingerprint": pa.array([shown(prints[k]) for k in own], pa.string()),
                "edited_fingerprint": pa.array([shown(p) for p in changed], pa.string()),
                "near_edited": pa.array([likeness(prints[k], p) for k, p in zip(own, changed, strict=True)], pa.float64()),
                "near_next": pa.array([likeness(prints[k], prints[k + 1]) for k in own], pa.float64())})

    ship_package(docs.sparkSession)
    least = F.lit(-(1 << 63))
    found = with_next(texts(docs).withColumn("doc_id", F.coalesce("doc_id", least))).mapInArrow(
        compared, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                  "near_edited double, near_next double")
    return found.withColumn("doc_id", F.nullif("doc_id", least))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited copies."""
    return edited_fingerprints(read(spark, base_dir, "documents"))
