"""Removal of byte strings that occur earlier in the corpus, by a prefix-free parse.

The minimal hash of the short strings inside a 100-byte string is its trigger. Neighbouring strings mostly share one,
so a document falls into phrases: the longest runs of neighbouring 100-byte strings with one trigger. Every 100-byte
string lies in exactly one phrase, and equal strings lie in phrases with equal triggers wherever they stand.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featherlens.llm.hashing import U, range_hash, running_hash, text_slices
from featherlens.llm.tables import read, settled, texts
from featherlens.session import ship_package

#: Bytes of a string that counts as a repeat, and of the short strings that triggers are taken from.
MATCH, GRAM = 100, 32
REACH = MATCH - GRAM + 1
#: Strings of a phrase that are looked up together first.
STEP = 16
PLACE = "doc_id long, text_sum int, start int"


def sliding_least(values: np.ndarray, size: int) -> np.ndarray:
    """Least of every `size` neighbouring values."""
    out, width = values, 1
    while width * 2 <= size:
        out = np.minimum(out[:-width], out[width:])
        width *= 2
    rest = size - width
    return np.minimum(out[:len(out) - rest], out[rest:]) if rest else out


def parse(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """The phrases of all texts: running hash, text index, start, number of strings, trigger, overlaps.

    `overlaps` says that the trigger's bytes occur more than once in a phrase, so that it may repeat itself.
    """
    running = running_hash(data)
    none = np.zeros(0, np.int64)
    if len(data) < MATCH:
        return running, none, none, none, none.astype(U), none.astype(bool)
    starts = np.arange(len(data) - GRAM + 1)
    grams = range_hash(running, starts, starts + GRAM)
    trigger = sliding_least(grams, REACH)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(trigger)]
    inside = starts[:len(trigger)] + MATCH <= offsets[text + 1]
    new = inside.copy()
    new[1:] &= (trigger[1:] != trigger[:-1]) | (text[1:] != text[:-1]) | ~inside[:-1]
    first = np.flatnonzero(new)
    kept = np.concatenate([[0], np.cumsum(inside)])
    strings = kept[np.append(first[1:], len(trigger))] - kept[first]
    found, end = trigger[first], first + strings
    hits = np.concatenate([[0], np.cumsum(grams[:len(trigger)] == trigger)])
    times = hits[end] - hits[first]
    for k in range(REACH - 1):
        times += grams[end + k] == found
    return running, text[first], first, strings, found, times > 1


def phrases(docs: DataFrame) -> DataFrame:
    """One row per phrase: trigger, content (hash of its bytes), overlaps, and its place and number of strings."""

    def parsed(batches):
        for rows, data, offsets in text_slices(batches):
            running, text, start, strings, trigger, overlaps = parse(data, offsets)
            owner = pa.array(text)
            yield pa.record_batch({
                "trigger": trigger.view(np.int64), "overlaps": overlaps,
                "content": (range_hash(running, start, start + strings + MATCH - 1) + strings.astype(U)).view(np.int64),
                "doc_id": rows.column(0).take(owner), "text_sum": rows.column(1).take(owner),
                "start": (start - offsets[text]).astype(np.int32), "strings": strings.astype(np.int32)})

    return docs.select("doc_id", "text_sum", "text").mapInArrow(
        parsed, f"trigger long, overlaps boolean, content long, {PLACE}, strings int")


def cores(docs: DataFrame) -> DataFrame:
    """Strings of listed phrases in small sets with a common core: core and content (hashes), place, strings, data.

    `docs` has a list `phrases` of (start, strings). All strings of a set have their trigger at about the same distance
    from their start, so they share the bytes around it; where no other set has this core, none of them occurs again.
    """

    def cut(batches):
        for rows, data, offsets in text_slices(batches):
            lists = rows.column(rows.schema.get_field_index("phrases"))
            flat = lists.flatten()
            owner = np.repeat(np.arange(len(rows)), np.diff(lists.offsets.to_numpy()))
            first = flat.field("start").to_numpy().astype(np.int64) + offsets[owner]
            count = flat.field("strings").to_numpy().astype(np.int64)
            running = running_hash(data)
            starts = np.arange(max(len(data) - GRAM + 1, 0))
            grams = range_hash(running, starts, starts + GRAM)
            trigger = sliding_least(grams, REACH)
            phrase = np.repeat(np.arange(len(first)), count)
            string = np.arange(len(phrase)) - np.repeat(np.cumsum(count) - count, count) + first[phrase]
            ahead = np.full(len(string), -1)  # distance of the first trigger in each string
            left = np.arange(len(string))
            for k in range(REACH):
                hit = grams[string[left] + k] == trigger[string[left]]
                ahead[left[hit]] = k
                left = left[~hit]
            fixed = string + ahead - ahead // STEP * STEP
            new = np.ones(len(string), dtype=bool)
            new[1:] = (fixed[1:] != fixed[:-1]) | (phrase[1:] != phrase[:-1])
            head = np.flatnonzero(new)
            size = np.diff(np.append(head, len(string)))
            low = string[head]
            owner = pa.array(owner[phrase[head]])
            raw, high = data.tobytes(), low + size + MATCH - 1
            yield pa.record_batch({
                "content": range_hash(running, low, high).view(np.int64),
                "core": (range_hash(running, fixed[head], fixed[head] + MATCH - STEP + 1)
                         + (ahead[head] // STEP).astype(U)).view(np.int64),
                "doc_id": rows.column(0).take(owner), "text_sum": rows.column(1).take(owner),
                "start": (low - offsets[owner.to_numpy()]).astype(np.int32), "strings": size.astype(np.int32),
                "data": pa.array([raw[a:b] for a, b in zip(low.tolist(), high.tolist(), strict=True)],
                                 pa.binary())})

    return docs.select("doc_id", "text_sum", "text", "phrases").mapInArrow(
        cut, f"content long, core long, {PLACE}, strings int, data binary")


def strings(sets: DataFrame) -> DataFrame:
    """string (hash of its bytes) and place of every string in the sets."""

    def listed(batches):
        for rows, data, offsets in text_slices(batches, "data"):
            running = running_hash(data)
            count = np.diff(offsets) - MATCH + 1
            owner = np.repeat(np.arange(len(rows)), count)
            ahead = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
            at = offsets[owner] + ahead
            taken = pa.array(owner)
            yield pa.record_batch({
                "string": range_hash(running, at, at + MATCH).view(np.int64), "doc_id": rows.column(0).take(taken),
                "text_sum": rows.column(1).take(taken),
                "start": (rows.column(2).to_numpy()[owner] + ahead).astype(np.int32)})

    return sets.select("doc_id", "text_sum", "start", "data").mapInArrow(listed, f"string long, {PLACE}")


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """doc_id, text_sum, start, strings: neighbouring 100-byte strings that all occur earlier in the corpus.

    `docs` has doc_id, text_sum and text. Phrases whose trigger occurs once are dropped at once. Of equal phrases only
    the first stays, in a dictionary, and all strings of the others are repeats. Dictionary phrases with a common
    trigger may still share some strings. These are compared in small sets, and one by one where sets differ, which takes
    the place of a suffix order of the dictionary: only equality within 100 bytes counts here, not order.
    """
    place = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_sum", "start")
    parsed = phrases(docs)
    triggers = (parsed.groupBy("trigger").agg(F.sum(F.when(F.col("overlaps"), 2).otherwise(1)).alias("n"))
                .filter("n > 1").select("trigger"))
    found = settled(parsed.join(triggers, "trigger", "left_semi"), "phrases")
    dictionary = settled(found.groupBy("trigger", "content").agg(
        F.min(place).alias("first"), F.max("overlaps").alias("overlaps"), F.max("strings").alias("strings")), "dictionary")
    later = (found.drop("strings", "overlaps").join(dictionary, ["trigger", "content"]).filter(place != F.col("first"))
             .select("doc_id", "text_sum", "start", "strings"))
    shared = (dictionary.groupBy("trigger").agg(F.sum(F.when(F.col("overlaps"), 2).otherwise(1)).alias("n"))
              .filter("n > 1").select("trigger"))
    lists = (dictionary.join(shared, "trigger", "left_semi")
             .groupBy(F.col("first.doc_id").alias("id"), F.col("first.text_sum").alias("sum"))
             .agg(F.sort_array(F.collect_list(F.struct("first.start", "strings"))).alias("phrases")))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_sum") == F.col("sum"))
    sets = settled(cores(docs.join(lists, same)), "sets")
    contents = settled(sets.groupBy("core", "content").agg(F.min(place).alias("first")), "set-contents")
    alike = contents.groupBy("core").count().filter("count > 1").select("core")
    later_sets = (sets.select("core", "content", "doc_id", "text_sum", "start", "strings")
                  .join(contents, ["core", "content"]).filter(place != F.col("first"))
                  .select("doc_id", "text_sum", "start", "strings"))
    differing = contents.join(alike, "core", "left_semi")
    listed = settled(strings(sets.join(differing, ["core", "content"]).filter(place == F.col("first"))), "strings")
    first = (listed.groupBy("string").agg(F.min(place).alias("first"), F.count("*").alias("n"))
             .filter("n > 1").select("string", "first"))
    single = (listed.join(first, "string").filter(place != F.col("first"))
              .select("doc_id", "text_sum", "start", F.lit(1).alias("strings")))
    parts = [settled(part, "ranges") for part in (later, later_sets, single)]  # one after the other, to need less disk
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every document without the bytes that a 100-byte string covers which also starts earlier in the corpus.

    Earlier means in a document with a smaller doc_id, or further up in the same one. Strings may overlap, never cross
    documents, and are judged on the input, not on what is left. Returns doc_id, n_bytes, n_removed, n_spans (removed runs)
    and kept (the remaining bytes, which may cut a character). A null text is empty; a null doc_id counts as larger than
    any other; rows that repeat a document get the same result each; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    rows = texts(docs).withColumn("text_sum", (F.crc32(F.encode("text", "UTF-8")) - (1 << 31)).cast("int"))
    ranges = (repeated_ranges(rows).groupBy(F.col("doc_id").alias("id"), F.col("text_sum").alias("sum"))
              .agg(F.collect_list(F.struct("start", "strings")).alias("ranges")))

    def cut(batches):
        for part, data, offsets in text_slices(batches):
            lists = part.column(part.schema.get_field_index("ranges"))
            gone = np.zeros(len(data) + 1, np.int32)
            flat = lists.flatten()
            counts = np.diff(lists.offsets.to_numpy())
            counts[lists.is_null().to_numpy(zero_copy_only=False)] = 0
            base = offsets[np.repeat(np.arange(len(part)), counts)]
            start = flat.field("start").to_numpy() + base
            np.add.at(gone, start, 1)
            np.add.at(gone, start + flat.field("strings").to_numpy() + MATCH - 1, -1)
            keep = np.cumsum(gone[:-1]) == 0
            opens = ~keep
            edges = offsets[1:-1][offsets[1:-1] < len(data)]
            closed = np.concatenate([[True], keep[:-1]]) if len(data) else keep
            closed[edges] = True
            opens &= closed
            kept, spans = (np.concatenate([[0], np.cumsum(x)])[offsets] for x in (keep, opens))
            left = data[keep].tobytes()
            yield pa.record_batch({
                "doc_id": part.column(0), "n_bytes": np.diff(offsets), "n_removed": np.diff(offsets) - np.diff(kept),
                "n_spans": np.diff(spans),
                "kept": pa.array([left[a:b] for a, b in zip(kept[:-1].tolist(), kept[1:].tolist(), strict=True)], pa.binary())})

    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_sum") == F.col("sum"))
    return rows.join(ranges, same, "left").select("doc_id", "text", "ranges").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of all documents without repeated strings: sizes, removed runs and SHA-256 of the remaining bytes."""
    return remove_repeats(read(spark, base_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
