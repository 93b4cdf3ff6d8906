"""Finding benchmark items in documents, even with other numbers, names or units.

Words become templates first: numbers, capitalised words and units of measure are replaced by a
placeholder of their kind. Runs of five template words are looked up by hash. A document holds an item if it has
most of the item's runs, or a long unbroken part of the item, and fills the placeholders consistently, so that one name
of the item always stands for one name of the document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featherlens.llm.hashing import U, Words, range_hash, text_slices, window_hashes
from featherlens.llm.tables import read, text_key, texts
from featherlens.session import ship_package, stored

RUN = 5
#: Words that a run must have besides its placeholders.
LEAST_FIXED = 2
#: Share of an item's runs that a document must have, and share of slots that must be filled consistently.
COVERAGE = 0.8
#: A part of an item counts by itself from so many words in a row.
PART_WORDS = 13
#: Hashes of item runs that are looked up in one pass over the documents (8 MB in each worker).
LOOKED_UP_TOGETHER = 1_000_000

UNITS = """
mm cm m km inch inches foot feet ft yard yards mile miles metre metres meter meters kilometre kilometres kilometer
kilometers mg g kg gram grams kilogram kilograms pound pounds lb lbs ounce ounces oz ton tons ml l litre litres liter
liters gallon gallons second seconds minute minutes hour hours day days week weeks month months year years cent cents
dollar dollars euro euros percent degree degrees
""".split()


def _hashes(words: list[str]) -> np.ndarray:
    data = np.frombuffer(" ".join(words).encode(), dtype=np.uint8)
    return np.sort(Words(data, np.array([0, len(data)])).hashes)


UNIT_HASHES = _hashes(UNITS)
NUMBER, NAME, UNIT = U(1), U(2), U(3)


def template_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text index, hash, slot values) of every run of five template words; a value is 0 where no placeholder is.

    Any capitalised word may be a name, also the first of a sentence, so a word's kind never depends on its surroundings.
    A number with separators is one word. Runs with too few words besides their placeholders say little; they keep
    all their words, and only a verbatim copy has them too.
    """
    words = Words(data, offsets)
    digits = data[words.starts] - 48 < 10 if len(words.starts) else np.zeros(0, bool)
    more = np.zeros(len(words.starts), dtype=bool)
    more[1:] = (digits[1:] & digits[:-1] & (words.starts[1:] - words.ends[:-1] == 1) & (words.text[1:] == words.text[:-1])
                & np.isin(data[np.minimum(words.ends[:-1], len(data) - 1)], np.frombuffer(b".,", np.uint8)))
    first = np.flatnonzero(~more)
    n = len(first)
    if n < RUN:
        return np.zeros(0, np.int64), np.zeros(0, U), np.zeros((0, RUN), U)
    starts, text = words.starts[first], words.text[first]
    plain = range_hash(words.running, starts, words.ends[np.append(first[1:], len(more)) - 1])
    initial = data[starts]
    second = np.minimum(starts + 1, len(data) - 1)
    capital = (words.lower[starts] != initial) | ((initial == 0xC3) & (words.lower[second] != data[second]))
    unit = UNIT_HASHES[np.searchsorted(UNIT_HASHES, plain) % len(UNIT_HASHES)] == plain
    codes = np.select([digits[first], capital, unit], [NUMBER, NAME, UNIT], plain)
    slot = codes != plain
    whole = np.flatnonzero(text[:n - RUN + 1] == text[RUN - 1:])
    values = np.where(slot, plain, U(0))[whole[:, None] + np.arange(RUN)]
    verbatim = (values != 0).sum(axis=1) > RUN - LEAST_FIXED
    values[verbatim] = 0
    return text[whole], np.where(verbatim, window_hashes(plain, RUN)[whole], window_hashes(codes, RUN)[whole]), values


def _runs(rows: pa.RecordBatch, keys: list[str], text, hashes, values, nth) -> pa.RecordBatch:
    owner = pa.array(text)
    slots = pa.ListArray.from_arrays(np.arange(0, values.size + 1, RUN, dtype=np.int32), values.view(np.int64).ravel())
    return pa.record_batch([*(rows.column(k).take(owner) for k in range(len(keys))), pa.array(nth.astype(np.int32)),
                            pa.array(hashes.view(np.int64)), slots], [*keys, "nth", "run", "slots"])


def item_runs(items: DataFrame) -> DataFrame:
    """item_id, nth, run, slots of every run of every item."""

    def runs(batches):
        for rows, data, offsets in text_slices(batches):
            text, hashes, values = template_runs(data, offsets)
            yield _runs(rows, ["item_id"], text, hashes, values, np.arange(len(text)))

    return items.mapInArrow(runs, "item_id long, nth int, run long, slots array<long>")


def document_hits(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """doc_id, key, nth, run, slots of the document runs whose hash is in the sorted array `wanted`."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def hits(batches):
        known = shared.value
        for rows, data, offsets in text_slices(batches):
            text, hashes, values = template_runs(data, offsets)
            ids = hashes.view(np.int64)
            hit = np.flatnonzero(known[np.searchsorted(known, ids) % len(known)] == ids)
            yield _runs(rows, ["doc_id", "key"], text[hit], hashes[hit], values[hit],
                        hit - np.searchsorted(text, text[hit]))

    return docs.select("doc_id", "key", "text").mapInArrow(
        hits, "doc_id long, key binary, nth int, run long, slots array<long>")


def benchmark_matches(docs: DataFrame, items: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """Which documents hold which benchmark items: doc_id, key, item_id, coverage.

    `items` has item_id and text. `coverage` is the share of the item's distinct runs found in the document; only
    matches that reach the asked share, or hold 13 words of the item in a row whatever share that is, and fill at least
    80% of their placeholders consistently are returned. Items of
    fewer than five words and null texts match nothing. Rows that repeat a document or item are matched once. `key`
    stands for the document's text.
    """
    ship_package(docs.sparkSession)
    asked = items.select(F.col("item_id").cast("long").alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    runs = stored(item_runs(asked.distinct()), "item-runs")
    keyed = texts(docs).withColumn("key", text_key())
    hashes = runs.select("run").distinct()
    blocks = max(1, -(-hashes.count() // LOOKED_UP_TOGETHER))
    hits = None
    for block in range(blocks):  # one pass for all but huge sets of items
        mine = hashes.filter(F.pmod("run", F.lit(blocks)) == block).toPandas()["run"].to_numpy(np.int64)
        if len(mine):
            found = document_hits(keyed, np.sort(mine))
            hits = found if hits is None else hits.unionByName(found)
    if hits is None:
        return keyed.select("doc_id", "key", F.lit(None).cast("long").alias("item_id"),
                            F.lit(None).cast("double").alias("coverage")).limit(0)
    pair = ["doc_id", "key", "item_id"]
    both = stored(hits.select("doc_id", "key", "nth", "run", "slots").distinct()
                  .join(runs.select("item_id", "run", F.col("slots").alias("item_slots")).distinct(), "run"), "matches")
    sizes = runs.groupBy("item_id").agg(F.countDistinct("run").alias("runs"))
    before = F.row_number().over(Window.partitionBy(*pair).orderBy("nth"))
    parts = (both.select(*pair, "nth", "run").distinct().withColumn("part", F.col("nth") - before)
             .groupBy(*pair, "part").agg(F.collect_set("run").alias("some"))
             .groupBy(*pair).agg(F.max(F.size("some")).alias("longest"),
                                 F.size(F.array_distinct(F.flatten(F.collect_list("some")))).alias("found")))
    covered = (parts.join(sizes, "item_id").withColumn("coverage", F.col("found") / F.col("runs"))
               .filter((F.col("coverage") >= coverage) | (F.col("longest") > PART_WORDS - RUN)))
    uses = (both.drop("nth").distinct().select(*pair, F.explode(F.arrays_zip("item_slots", "slots")).alias("slot"))
            .filter("slot.item_slots <> 0").groupBy(*pair, "slot").count()
            .groupBy(*pair, "slot.item_slots").agg(F.max("count").alias("most"), F.sum("count").alias("uses"))
            .groupBy(*pair).agg((F.sum("most") / F.sum("uses")).alias("consistent")))
    uses = uses.withColumnsRenamed({name: f"used_{name}" for name in pair})
    same = (F.col("item_id") == F.col("used_item_id")) & (F.col("key") == F.col("used_key")) \
        & F.col("doc_id").eqNullSafe(F.col("used_doc_id"))
    return (covered.join(uses, same, "left").filter(F.coalesce("consistent", F.lit(1.0)) >= COVERAGE)
            .select(*pair, "coverage"))


def drop_contaminated(docs: DataFrame, items: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """The documents that hold no benchmark item; columns stay as they are. See `benchmark_matches`."""
    found = benchmark_matches(docs, items, coverage).select(
        F.col("doc_id").alias("found_id"), F.col("key").alias("found_key")).distinct()
    same = (F.col("doc_id").cast("long").eqNullSafe(F.col("found_id"))
            & (text_key(F.coalesce("text", F.lit(""))) == F.col("found_key")))
    return docs.join(found, same, "left_anti")


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold an item of the benchmark table: doc_id, item_id and the share of the item found."""
    return benchmark_matches(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark")).select(
        "doc_id", "item_id", "coverage")
