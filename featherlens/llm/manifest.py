"""A Merkle tree over a table of documents: one root for all rows, and a proof for each row.

Every document is a leaf. The leaves of a language form a tree in which up to eight neighbours share a parent, and the
roots of the languages form a tree of the same kind above them. Levels are built one after the other: columns that look
a fixed number of rows back and ahead give each node its siblings, and the first child of a run computes the parent.
On the way down again, each node adds its siblings to the path of its parent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featherlens.llm.tables import read
from featherlens.session import stored

#: Children of a node.
FANOUT = 8
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts one after the other, as lower-case hex."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def framed(value: Column) -> Column:
    """A value with its length in front, so that no two rows give the same leaf text; a null is a dash."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf(text: Column) -> Column:
    """The leaf of a document that has `text` as its text."""
    return digest(*[framed(text if name == "text" else F.col(name)) for name in LEAF_COLUMNS])


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """`rows`, stored, with position (gapless from 0 in each group) and size (rows of the group).

    Rows are sorted by ranges over all tasks, so a group of any size is no single task's work.
    """
    ranged = stored(rows.withColumn("nth", F.monotonically_increasing_id())
                    .repartitionByRange(group, *order, "nth").sortWithinPartitions(group, *order, "nth")
                    .withColumn("nth", F.monotonically_increasing_id())
                    .withColumn("part", F.spark_partition_id()), "ranged")
    parts = ranged.groupBy(group, "part").agg(F.min("nth").alias("first"), F.count("*").alias("rows"))
    whole = Window.partitionBy(group)
    before = F.sum("rows").over(whole.orderBy("part")) - F.col("rows")
    places = parts.select(group, "part", (before - F.col("first")).alias("shift"), F.sum("rows").over(whole).alias("size"))
    return stored(ranged.join(places, [group, "part"]).withColumn("position", F.col("nth") + F.col("shift"))
                  .drop("nth", "part", "shift"), "numbered")


def with_siblings(nodes: DataFrame) -> DataFrame:
    """Nodes with their parent's position and the digests of the siblings before and after them, joined to one text."""
    slot = F.col("position") % FANOUT
    length = F.least(F.lit(FANOUT), F.col("size") - F.col("parent") * FANOUT)  # the last run may be shorter
    run = Window.partitionBy("tree", "parent").orderBy("position")
    steps = range(1, FANOUT)
    before = [F.when(slot >= k, F.lag("node", k).over(run)) for k in reversed(steps)]
    after = [F.when(slot + k < length, F.lead("node", k).over(run)) for k in steps]
    return (nodes.withColumn("parent", F.floor(F.col("position") / FANOUT))
            .withColumns({"before": F.concat_ws("", *before), "after": F.concat_ws("", *after)}))


def parents(nodes: DataFrame) -> DataFrame:
    """The level above `nodes`. The only node of a tree is its root and moves up as it is."""
    first = with_siblings(nodes).filter(F.col("position") % FANOUT == 0)
    return first.select("tree", F.col("parent").alias("position"), F.ceil(F.col("size") / FANOUT).alias("size"),
                        F.when(F.col("size") == 1, F.col("node")).otherwise(digest(F.col("node"), F.col("after")))
                        .alias("node"))


def levels(leaves: DataFrame) -> list[DataFrame]:
    """All levels of the trees in `leaves` (tree, position, size, node), from the leaves to one root for each tree."""
    found, most = [leaves], leaves.agg(F.max("size")).first()[0] or 1
    while most > 1:
        found.append(stored(parents(found[-1]), "tree-level"))
        most = -(-most // FANOUT)
    return found


def with_paths(trees: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The leaves of `trees` with `path`: the siblings (before, after) at each level, from the leaf upwards.

    `roots` has a row for each tree, with the path of its root and any further columns, which the leaves receive too.
    """
    above = roots.withColumn("position", F.lit(0).cast("long"))
    passed = [name for name in roots.columns if name not in ("tree", "path")]
    for nodes in reversed(trees[:-1]):
        higher = above.select("tree", F.col("position").alias("parent"), F.col("path").alias("higher"), *passed)
        step = F.array(F.struct("before", "after"))
        above = (with_siblings(nodes).join(higher, ["tree", "parent"])
                 .withColumn("path", F.when(F.col("size") == 1, F.col("higher")).otherwise(F.concat(step, "higher")))
                 .drop("parent", "before", "after", "higher"))
    if len(trees) == 1:
        above = trees[0].join(above.drop("position"), "tree")
    return above


def folded(node: Column, path: Column) -> Column:
    """The root that a leaf leads to with the siblings of a path."""
    return F.aggregate(path, node, lambda low, step: digest(step["before"], low, step["after"]))


def merkle_manifest(docs: DataFrame, changed_text: Column | None = None) -> DataFrame:
    """Leaf, root and proof of every row of `docs` (doc_id, source, lang, n_chars, text).

    Returns doc_id, leaf, subroot (the root of the document's language), root, proof_sha256 (digest of all siblings from
    the leaf to the root), folded_root and verified. The last two check a later state of the table: the leaf is computed
    again with `changed_text` and folded with the stored siblings; only an unchanged row leads to the root.

    Leaves are in the order of doc_id, nulls first; rows that repeat a doc_id follow the order of their leaves. A null
    lang is a language of its own and comes first. An empty table gives no rows. Further columns are ignored.
    """
    text = F.col("text")
    named = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))  # sorts like lang, without nulls
    leaves = numbered(docs.select(named.alias("tree"), "doc_id", leaf(text).alias("node"),
                                  leaf(text if changed_text is None else changed_text).alias("now")),
                      "tree", ["doc_id", "node"])
    by_language = levels(leaves)
    subroots = by_language[-1].select(F.lit("").alias("tree"), F.col("tree").alias("language"), "node")
    over_all = levels(numbered(subroots, "tree", ["language"]))
    top = over_all[-1].select("tree", F.expr("cast(array() as array<struct<before: string, after: string>>)").alias("path"),
                              F.col("node").alias("root"))
    languages = with_paths(over_all, top).select(F.col("language").alias("tree"), "path", F.col("node").alias("subroot"),
                                                 "root")
    found = with_paths(by_language, languages).withColumn("folded_root", folded(F.col("now"), F.col("path")))
    proof = F.array_join(F.transform("path", lambda step: F.concat(step["before"], step["after"])), "")
    return found.select("doc_id", F.col("node").alias("leaf"), "subroot", "root", digest(proof).alias("proof_sha256"),
                        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def lower_cased_third(text: Column) -> Column:
    """`text` with its letters A to Z in lower case where three divides the CRC-32 of the decimal doc_id."""
    return F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0,
                  F.translate(text, UPPER, LOWER)).otherwise(text)


def document_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The manifest of all documents, checked against a copy in which about a third of the texts lost their capitals."""
    return merkle_manifest(read(spark, base_dir, "documents"), lower_cased_third(F.col("text")))
