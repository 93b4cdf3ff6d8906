"""Groups of near-duplicate texts by weighted MinHash signatures made with darts.

A text is a set of word shingles weighted by how often they occur. Each unit of weight gets a Poisson process of
darts, hashed from the shingle and the unit alone, so equal shingles throw equal darts in every text. A dart has a
coordinate of the signature and a rank; the earliest dart of a coordinate is kept. Two texts agree in a coordinate
with probability equal to their weighted Jaccard similarity. The range of ranks shrinks with a text's weight, so a
long text throws few darts more than it has shingles.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featherlens.llm.components import connected_components
from featherlens.llm.hashing import SHINGLED_BYTES, U, Words, mix, occurrences, powers, shingles, text_slices
from featherlens.llm.tables import possible_matches, read, text_key, texts
from featherlens.session import ship_package, stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: 32 bands of 4 coordinates: a pair at similarity 0.8 shares no band once in 20 million times.
BANDS, BAND_ROWS = 32, 4
COORDINATES = BANDS * BAND_ROWS
#: Units of weight are counted by so many counters, however many units there are.
COUNTERS = 1 << 20
#: Members of another class that a text is compared with before all others.
TRIED_FIRST = 8
#: Sizes of overlaps are compared with this tolerance, so that rounding excludes no pair.
ROUNDING = 1e-6
#: Chances that a Poisson variable of mean 1 is above 0, 1, 2, ...
_ABOVE = 1 - np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
_LIMITS = (_ABOVE * 2.0**64).astype(U)


def weighted_units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text index, key) of every unit of weight: the nth occurrence of a shingle has the same key in every text."""
    text, found = shingles(Words(data, offsets), SHINGLE_WORDS)
    order, nth = occurrences(found ^ mix(text.astype(U) + U(1)))
    return text[order], mix(found[order] + nth.astype(U) * U(0xD1342543DE82EF95))


def throw_darts(text: np.ndarray, units: np.ndarray, count: int) -> np.ndarray:
    """Signatures of `count` texts (count x COORDINATES); texts without units keep zeros."""
    out = np.zeros((count, COORDINATES), dtype=U)
    weight = np.bincount(text, minlength=count)
    darts = COORDINATES * (math.log(COORDINATES) + 5)  # so many leave a coordinate empty in few texts
    todo = weight > 0
    while todo.any():
        reach = darts / np.maximum(weight, 1)  # ranks run from 0 to here
        mine = todo[text]
        at, keys = text[mine], units[mine]
        cells = np.ceil(reach[at]).astype(np.int64)
        cell = np.arange(cells.sum()) - np.repeat(np.cumsum(cells) - cells, cells)
        at, keys = np.repeat(at, cells), mix(np.repeat(keys, cells) + cell.astype(U) * U(0x9FB21C651E98DF25))
        thrown = np.zeros(len(keys), dtype=np.int64)
        for limit in _LIMITS[_LIMITS > 0]:
            thrown += keys < limit
        nth = np.arange(thrown.sum()) - np.repeat(np.cumsum(thrown) - thrown, thrown)
        at, cell = np.repeat(at, thrown), np.repeat(cell, thrown)
        dart = mix(np.repeat(keys, thrown) + (nth + 1).astype(U) * U(0xA0761D6478BD642F))
        rank = cell + (dart >> U(11)).astype(np.float64) / 2.0**53
        near = rank < reach[at]
        at, dart, rank = at[near], dart[near], rank[near]
        place = at * COORDINATES + (mix(dart) % U(COORDINATES)).astype(np.int64)
        first = np.full(count * COORDINATES, np.inf)
        np.minimum.at(first, place, rank)
        won = rank == first[place]
        found = np.zeros(count * COORDINATES, dtype=U)
        found[place[won]] = dart[won]
        full = np.isfinite(first).reshape(count, COORDINATES).all(axis=1) & todo
        out[full] = found.reshape(count, COORDINATES)[full]
        todo &= ~full
        darts *= 2
    return out


def band_hashes(signatures: np.ndarray) -> np.ndarray:
    """One hash per band, different between bands (n x BANDS)."""
    grouped = signatures.reshape(len(signatures), BANDS, BAND_ROWS)
    return mix((grouped * powers(0x9E3779B97F4A7C15, BAND_ROWS + 1)[1:]).sum(axis=2, dtype=U)
               + np.arange(1, BANDS + 1, dtype=U))


def text_bands(docs: DataFrame) -> DataFrame:
    """key and band hashes of each text; texts without words have none."""

    def banded(batches):
        for rows, data, offsets in text_slices(batches, max_bytes=1 << 20):
            text, units = weighted_units(data, offsets)
            some = np.unique(text)
            hashes = band_hashes(throw_darts(text, units, len(rows)))[some].view(np.int64)
            yield pa.record_batch({
                "key": rows.column(0).take(pa.array(some)),
                "bands": pa.ListArray.from_arrays(np.arange(0, hashes.size + 1, BANDS, dtype=np.int32), hashes.ravel())})

    ship_package(docs.sparkSession)
    return docs.select("key", "text").mapInArrow(banded, "key binary, bands array<long>")


def similar_pairs(pairs: DataFrame, similarity: float, units=weighted_units) -> DataFrame:
    """Pairs (a, b, text_a, text_b) whose weighted Jaccard similarity of shingles reaches `similarity`.

    `units` takes a slice of texts apart, as `weighted_units` does; another function measures by other units.
    """

    def checked(batches):
        for batch in batches:
            for at in range(0, len(batch), 64):
                rows = batch.slice(at, 64)
                sides = []
                for column in ("text_a", "text_b"):
                    found = [(k + at, *units(data, offsets)) for k, (_, data, offsets)
                             in _numbered(text_slices([rows], column))]
                    sides.append((np.concatenate([text + k - at for k, text, _ in found]),
                                  np.concatenate([keys for _, _, keys in found])))
                (text_a, keys_a), (text_b, keys_b) = sides
                text = np.concatenate([text_a, text_b])
                both = np.concatenate([keys_a, keys_b]) ^ mix(text.astype(U) + U(1))
                order = np.argsort(both)
                same = both[order[1:]] == both[order[:-1]]
                common = np.bincount(text[order[1:]][same], minlength=len(rows))
                union = np.bincount(text, minlength=len(rows)) - common
                yield rows.select(["a", "b"]).filter(pa.array(common + ROUNDING >= similarity * np.maximum(union, 1)))

    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(checked, "a binary, b binary")


def _numbered(slices):
    """Each slice with the number of rows before it."""
    before = 0
    for item in slices:
        yield before, item
        before += len(item[0])


def compared(docs: DataFrame, pairs: DataFrame, similarity: float, units=weighted_units) -> DataFrame:
    """Those of the `pairs` of keys whose texts are near duplicates; only texts in a pair are shuffled."""
    pairs = stored(pairs.select(F.least("key", "other").alias("a"), F.greatest("key", "other").alias("b")).distinct(),
                   "pairs")
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct(), "compared-keys")
    found = stored(possible_matches(docs.select("key", "text"), wanted, "key").dropDuplicates(["key"])
                   .join(wanted, "key", "left_semi"), "compared-texts")
    full = (pairs.join(found.withColumnsRenamed({"key": "a", "text": "text_a"}), "a")
            .join(found.withColumnsRenamed({"key": "b", "text": "text_b"}), "b"))
    return similar_pairs(full, similarity, units)


def unit_counts(found: DataFrame, units=weighted_units) -> np.ndarray:
    """How often the units of weight occur in all texts, at the place `counter_of` each unit.

    Units that share a counter are counted together. The counts put units in order, so this costs time, but no result.
    """

    def counted(batches):
        total = np.zeros(COUNTERS, dtype=np.int64)
        for _, data, offsets in text_slices(batches, max_bytes=SHINGLED_BYTES):
            total += np.bincount(counter_of(units(data, offsets)[1]), minlength=COUNTERS)
        some = np.flatnonzero(total)
        yield pa.record_batch({"counter": pa.array(some.astype(np.int32)), "times": pa.array(total[some])})

    sums = (found.select("text").mapInArrow(counted, "counter int, times long")
            .groupBy("counter").agg(F.sum("times").alias("times")).toArrow())
    counts = np.zeros(COUNTERS, dtype=np.int64)
    counts[sums["counter"].to_numpy()] = sums["times"].to_numpy()
    return counts


def counter_of(units: np.ndarray) -> np.ndarray:
    """The counter of each unit of weight."""
    return (mix(units) % U(COUNTERS)).astype(np.int64)


def rarest_units(found: DataFrame, similarity: float, units=weighted_units) -> DataFrame:
    """unit, key, root, place, size: the rarest units of each text, as many as a near duplicate cannot lack all of.

    `place` counts from the text's rarest unit, `size` is the text's weight.
    """
    shared = found.sparkSession.sparkContext.broadcast(unit_counts(found, units))

    def rarest(batches):
        counts = shared.value
        for rows, data, offsets in text_slices(batches, max_bytes=SHINGLED_BYTES):
            text, keys = units(data, offsets)
            often = counts[counter_of(keys)]
            keys = keys.view(np.int64)
            order = np.lexsort((keys, often, text))
            text, keys = text[order], keys[order]
            size = np.bincount(text, minlength=len(rows))
            place = np.arange(len(text)) - (np.cumsum(size) - size)[text]
            some = place <= size[text] * (1 - similarity) + ROUNDING
            owner = pa.array(text[some])
            yield pa.record_batch({
                "unit": pa.array(keys[some]), "key": rows.column(0).take(owner), "root": rows.column(1).take(owner),
                "place": pa.array(place[some].astype(np.int32)), "size": pa.array(size[text[some]].astype(np.int32))})

    return found.select("key", "root", "text").mapInArrow(rarest, "unit long, key binary, root long, place int, size int")


def of_several_classes(rare: DataFrame) -> DataFrame:
    """The rare units that texts with different roots hold, each with its most frequent root as `usual`."""
    usual = (rare.groupBy("unit").agg(F.min("root").alias("least"), F.max("root").alias("greatest"),
                                      F.mode("root").alias("usual")).filter("least <> greatest").select("unit", "usual"))
    return stored(rare.join(usual, "unit"), "shared-rare-units")


def links_by_rare_units(found: DataFrame, similarity: float, units=weighted_units) -> DataFrame:
    """Links (a, b) that join all near duplicates among texts (key, root, text) with different roots.

    The first unit that two texts share, in one order for all texts, leaves at most the units behind it to be shared as
    well. With the rarest units first, a passage that thousands of texts hold makes a pair only where it is enough for
    a near duplicate by itself. The members of the usual class with the fewest rare units of their own are tried first,
    which joins most texts to it; all pairs of texts that are still apart then follow.
    """
    rare = of_several_classes(rarest_units(found, similarity, units))
    members = (rare.filter("root = usual").groupBy("unit")
               .agg(F.min(F.struct("place", "key")).alias("member")))
    tried = (rare.filter("root <> usual").select("unit", "key", "usual").join(members, "unit").groupBy("key", "usual")
             .agg(F.slice(F.array_sort(F.collect_set("member")), 1, TRIED_FIRST).alias("members"))
             .select("key", F.explode("members.key").alias("other")))
    links = stored(compared(found, tried, similarity, units), "first-links")
    root = found.select("key", "root")
    classes = connected_components(links.join(root.toDF("a", "root_a"), "a").join(root.toDF("b", "root_b"), "b")
                                   .select(F.col("root_a").alias("a"), F.col("root_b").alias("b")))
    rare = of_several_classes(rare.drop("usual").join(classes.toDF("root", "joined"), "root", "left")
                              .withColumn("root", F.coalesce("joined", "root")).drop("joined"))
    one, two = rare.filter("root <> usual").alias("one"), rare.alias("two")
    needed = (F.col("one.size") + F.col("two.size")) * (similarity / (1 + similarity)) - ROUNDING
    apart = one.join(two, (F.col("one.unit") == F.col("two.unit")) & (F.col("one.root") != F.col("two.root"))
                     & (F.col("one.size") - F.col("one.place") >= needed)
                     & (F.col("two.size") - F.col("two.place") >= needed))
    return links.unionByName(compared(
        found, apart.select(F.col("one.key").alias("key"), F.col("two.key").alias("other")), similarity, units))


def near_duplicate_links(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Links (a, b) that join near duplicates among different texts, by their keys.

    `docs` has a key and a text per row; equal keys hold equal texts. Signatures are made where the texts are read, and
    only they are shuffled. Within a bucket of equal band hashes, texts are first compared with the bucket's least and
    greatest key, which all buckets of a class mostly share. Texts of buckets that still hold several classes are then
    joined on their rarest units, which finds every near duplicate among them. Whoever is compared is compared exactly.
    """
    buckets = stored(text_bands(docs).dropDuplicates(["key"]), "bands").select("key", F.explode("bands").alias("band"))
    partners = stored(buckets.groupBy("band").agg(F.min("key").alias("low"), F.max("key").alias("high"),
                                                  F.count("*").alias("size")).filter("size > 1"), "buckets")
    pairs = (buckets.join(partners, "band")
             .select("key", F.explode(F.array("low", "high")).alias("other")).filter("key <> other"))
    roots = connected_components(compared(docs, pairs, similarity))
    others = stored(buckets.join(partners.filter("size > 3"), "band").filter("key <> low and key <> high")
                    .join(roots.withColumnRenamed("node", "key"), "key", "left")
                    .select("band", "key", F.xxhash64(F.coalesce("root", "key")).alias("root")), "bucket-members")
    mixed = (others.groupBy("band").agg(F.min("root").alias("least"), F.max("root").alias("greatest"))
             .filter("least <> greatest").select("band"))
    apart = stored(others.join(mixed, "band", "left_semi").select("key", "root").distinct(), "texts-apart")
    found = stored(possible_matches(docs.select("key", "text"), apart, "key").dropDuplicates(["key"])
                   .join(apart, "key").select("key", "root", "text"), "compared-texts")
    return roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(
        links_by_rare_units(found, similarity))


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Every document with its class of near duplicates: doc_id, class_id, kept.

    class_id is the least doc_id of the class; a document without near duplicates is a class of its own. `kept` is true
    for one document of each class, the one that names it. Texts are alike if the weighted Jaccard similarity of their
    runs of five words is at least `similarity`; a text of fewer words is one run. Equal texts are always alike, empty
    and null ones too. A null doc_id counts as larger than any other; repeated rows share one result each; columns
    other than doc_id and text are ignored.
    """
    keyed = texts(docs).withColumn("key", text_key())
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "key")
    rows = stored(keyed.select("doc_id", "key"), "document-keys")
    firsts = rows.groupBy("key").agg(F.min(order).alias("first"))
    roots = connected_components(near_duplicate_links(keyed, similarity))
    rooted = stored(firsts.join(roots.withColumnRenamed("node", "key"), "key", "left")
                    .withColumn("root", F.coalesce("root", "key")), "rooted-texts")
    names = rooted.groupBy("root").agg(F.min("first").alias("name"))
    classes = rooted.join(names, "root").select("key", "name")
    return rows.join(classes, "key").select(
        "doc_id", F.col("name.doc_id").alias("class_id"),
        (F.col("doc_id").eqNullSafe(F.col("name.doc_id")) & (F.col("key") == F.col("name.key"))).alias("kept"))


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents without those that a class of near duplicates has a better representative for.

    Columns stay as they are. See `near_duplicate_classes`.
    """
    kept = near_duplicate_classes(docs, similarity).filter("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents with their classes of near duplicates at a similarity of 0.8 on runs of five words."""
    return near_duplicate_classes(read(spark, base_dir, "documents"))
