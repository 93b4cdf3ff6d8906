"""How quality filters interact: what each removes in every order in which they can be applied.

Each document gets a bit mask of the filters that it fails. Everything else follows from the number of documents with
each mask, so no order of filters is ever run. The one filter that needs the whole table finds exact copies, with tries
of full texts. A first trie in each input task recognises most copies before any text is moved. The texts left go to
ranges of text prefixes, each as long as it takes to keep a range small, and a trie per range finds the other copies.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featherlens.llm.tables import read
from featherlens.session import ship_package, stored

#: The filters by letter. What fails: few words; many repeated words; many capitals; symbols; copies of earlier texts.
FILTERS = "ABCDE"
LEAST_WORDS = 50
LEAST_DISTINCT_PERCENT, MOST_CAPITALS_PERCENT = 65, 5
CAPITALS, SYMBOLS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"
COPY = 1 << FILTERS.index("E")

#: Characters of text that a trie holds before it starts afresh.
TRIE_CHARS = 32 << 20
#: Texts are divided by a prefix of the first of these lengths that leaves few enough characters together.
PREFIX_CHARS = (16, 64, 256, 1024, 4096, 16384)
#: Prefixes that may be too common at each length; the room of a prefix grows with the table to keep to it.
LONG_PREFIXES = 10_000


class TextTrie:
    """A compressed trie of whole texts; the node where a text ends holds the least id seen with it."""

    def __init__(self):
        self.root, self.chars = ["", None, {}], 0  # label, least id, children by first character

    def add(self, text: str, number: float) -> bool:
        """Insert a text; true if it is in the trie with a smaller id."""
        node, at = self.root, 0
        while at < len(text):
            child = node[2].get(text[at])
            if child is None:
                child = node[2][text[at]] = [text[at:], None, {}]
                self.chars += len(text) - at
            elif not text.startswith(child[0], at):
                shared = self._shared(child[0], text, at)
                upper = node[2][text[at]] = [child[0][:shared], None, {child[0][shared]: child}]
                child[0] = child[0][shared:]
                child = upper
            node, at = child, at + len(child[0])
        known = node[1]
        node[1] = number if known is None else min(known, number)
        return known is not None and known < number

    @staticmethod
    def _shared(label: str, text: str, at: int) -> int:
        """Length of the longest common prefix of `label` and the text from `at`, which is less than the label."""
        low, high = 1, len(label) - 1
        while low < high:
            middle = (low + high + 1) // 2
            if text.startswith(label[:middle], at):
                low = middle
            else:
                high = middle - 1
        return low


def failed_filters(text: str) -> int:
    """Mask of the filters that a text fails by itself. Words are separated by ASCII white space."""
    data = text.encode()
    words = data.split()
    failed = (len(words) < LEAST_WORDS,
              100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words),
              100 * (len(data) - len(data.translate(None, CAPITALS))) > MOST_CAPITALS_PERCENT * len(text),
              len(data.translate(None, SYMBOLS)) < len(data))
    return sum(1 << k for k, fails in enumerate(failed) if fails)


def _numbers(ids: pa.Array) -> list:
    """Ids to compare; a null is larger than any other."""
    return [float("inf") if i is None else i for i in ids.to_pylist()]


def with_own_masks(docs: DataFrame) -> DataFrame:
    """doc_id, part, mask, text. The text is null where the document is known to repeat one with a smaller id."""

    def masked(batches):
        trie = TextTrie()
        for batch in batches:
            texts, masks = batch.column(2).to_pylist(), np.zeros(len(batch), dtype=np.int32)
            for k, (number, text) in enumerate(zip(_numbers(batch.column(0)), texts, strict=True)):
                masks[k] = failed_filters(text)
                if trie.chars > TRIE_CHARS:
                    trie = TextTrie()
                if trie.add(text, number):
                    masks[k] |= COPY
                    texts[k] = None
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(masks), pa.array(texts, pa.string())],
                                  ["doc_id", "part", "mask", "text"])

    return docs.mapInArrow(masked, "doc_id long, part string, mask int, text string")


def dividing_prefix(texts: DataFrame) -> Column:
    """The prefix of `text` by which texts are divided: longer where many texts start alike, the same for equal texts."""
    size = F.octet_length("text")
    room = max(TRIE_CHARS, (texts.agg(F.sum(size)).first()[0] or 0) // LONG_PREFIXES)
    common = []
    for length in PREFIX_CHARS[:-1]:
        start = F.xxhash64(F.left("text", F.lit(length)))
        found = texts.groupBy(start.alias("start")).agg(F.sum(size).alias("size")).filter(F.col("size") > room)
        common.append([row.start for row in found.select("start").collect()])
        if not common[-1]:
            break
        texts = texts.filter(start.isin(common[-1]))
    prefix = F.left("text", F.lit(PREFIX_CHARS[len(common)] if common[-1] else PREFIX_CHARS[len(common) - 1]))
    for length, starts in reversed(list(zip(PREFIX_CHARS, common, strict=False))):
        if starts:
            prefix = F.when(~F.xxhash64(F.left("text", F.lit(length))).isin(starts),
                            F.left("text", F.lit(length))).otherwise(prefix)
    return prefix


def with_copies_marked(open_rows: DataFrame) -> DataFrame:
    """doc_id, part, mask of rows with a text; the mask says whether the text stands in a row with a smaller id."""

    def marked(batches):
        trie, last = TextTrie(), None
        for batch in batches:
            masks = batch.column(2).to_numpy().copy()
            rows = zip(_numbers(batch.column(0)), batch.column(3).to_pylist(), batch.column(4).to_pylist(), strict=True)
            for k, (number, text, prefix) in enumerate(rows):
                if prefix != last and trie.chars > TRIE_CHARS:
                    trie = TextTrie()
                last = prefix
                if trie.add(text, number):  # the least id of a text comes first
                    masks[k] |= COPY
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(masks)], ["doc_id", "part", "mask"])

    ranged = (open_rows.withColumn("prefix", dividing_prefix(open_rows)).repartitionByRange("prefix")
              .sortWithinPartitions("prefix", F.col("doc_id").asc_nulls_last()))
    return ranged.mapInArrow(marked, "doc_id long, part string, mask int")


def effects(spark: SparkSession) -> DataFrame:
    """What one document with each mask adds to each step of each order: 120 orders x 5 steps x 32 masks."""
    rows = []
    for order in permutations(range(len(FILTERS))):
        name, earlier = "".join(FILTERS[k] for k in order), 0
        for step, k in enumerate(order):
            bit = 1 << k
            for mask in range(1 << len(FILTERS)):
                fails, gone = mask & bit > 0, mask & earlier > 0
                rows.append((name, step + 1, mask, int(not mask & (earlier | bit)), int(fails and not gone),
                             int(fails and gone), int(mask == bit), 120 // mask.bit_count() if fails else 0))
            earlier |= bit
    return spark.createDataFrame(rows, "filter_order string, step int, mask int, kept long, removed long, redundant long, "
                                       "unique_fails long, shapley long")


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts of every step of all 120 orders of the five filters, for each source.

    `docs` has doc_id, source and text, `labels` doc_id, quality and toxic. One row per part (a source; null counts as
    an empty one), filter_order and step, zeros included: kept after the step; removed by it; redundant, which fail its
    filter but went earlier; unique_fails, which fail no other filter; good_lost and toxic_lost, removed here with
    quality or toxic 1; shapley, what the filter removes summed over all orders.

    A null text is an empty one. A copy is a text that also stands in a row with a smaller doc_id, a null one being the
    largest; rows that repeat a doc_id are no copies of each other. Repeated labels count once, and 1 wins over 0; a
    row without doc_id has no label. An empty table gives no rows; further columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = stored(with_own_masks(docs.select(
        F.col("doc_id").cast("long"), F.coalesce("source", F.lit("")).alias("part"),
        F.coalesce("text", F.lit("")).alias("text"))), "filter-masks")
    light = ["doc_id", "part", "mask"]
    masks = (rows.filter("text is null").select(*light)
             .unionByName(with_copies_marked(rows.filter("text is not null"))))
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    counts = (masks.join(known, "doc_id", "left").groupBy("part", "mask")
              .agg(F.count("*").alias("rows"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
                   F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")))
    total = lambda effect, of="rows": F.sum(F.col(effect) * F.col(of))
    return (counts.join(F.broadcast(effects(spark)), "mask").groupBy("part", "filter_order", "step")
            .agg(*[total(name).alias(name) for name in ("kept", "removed", "redundant", "unique_fails")],
                 total("removed", "good").alias("good_lost"), total("removed", "toxic").alias("toxic_lost"),
                 total("shapley").alias("shapley")))


def document_filter_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The interactions of the filters on all documents."""
    return filter_interactions(read(spark, base_dir, "documents"), read(spark, base_dir, "labels"))
