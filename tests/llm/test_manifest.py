import hashlib
import zlib

from pyspark.sql import functions as F

from featherlens.llm.manifest import document_manifest, lower_cased_third, merkle_manifest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row, text):
    parts = [row["doc_id"], row["source"], row["lang"], row["n_chars"], text]
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in parts))


def grown(nodes):
    """(root, siblings (before, after) of every node from the bottom up) of one tree."""
    paths, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, k in zip(paths, place, strict=True):
            first = k - k % 8
            path.append(("".join(nodes[first:k]), "".join(nodes[k + 1:first + 8])))
        place = [k // 8 for k in place]
        nodes = [sha(*nodes[k:k + 8]) for k in range(0, len(nodes), 8)]
    return nodes[0], paths


def plain_manifest(rows):
    """The same tree built in memory, row by row."""
    by_lang = {}
    for row in rows:
        by_lang.setdefault(row["lang"], []).append(row)
    order = sorted(by_lang, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {}
    for lang in order:
        mine = sorted(by_lang[lang], key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, plain_leaf(r, r["text"])))
        trees[lang] = (mine, *grown([plain_leaf(r, r["text"]) for r in mine]))
    root, tops = grown([trees[lang][1] for lang in order])
    out = []
    for lang, top in zip(order, tops, strict=True):
        mine, subroot, paths = trees[lang]
        for row, path in zip(mine, paths, strict=True):
            text = row["text"]
            if text is not None and row["doc_id"] is not None and zlib.crc32(str(row["doc_id"]).encode()) % 3 == 0:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            fold = plain_leaf(row, text)
            for before, after in path + top:
                fold = sha(before, fold, after)
            out.append((row["doc_id"], plain_leaf(row, row["text"]), subroot, root,
                        sha(*(b + a for b, a in path + top)), fold, fold == root))
    return sorted(out, key=str)


SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, root string, size int"


def made_up(sizes):
    """Made-up documents, so many for each language."""
    rows = []
    for lang, size in sizes.items():
        for _ in range(size):
            k = len(rows)
            rows.append((k * 7 % 1009, None if k % 5 == 0 else "web", lang, None if k % 11 == 0 else k,
                         None if k % 13 == 0 else f"Text {k} É", "x", 3))
    return rows


def check(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    got = merkle_manifest(docs, lower_cased_third(F.col("text")))
    names = SCHEMA.replace(",", "").split()[::2]
    assert sorted((tuple(r) for r in got.collect()), key=str) == plain_manifest([dict(zip(names, r, strict=True)) for r in rows])


def test_manifest_equals_a_plain_tree(spark):
    check(spark, made_up({"de": 1, "en": 600, None: 9, "": 8, "é": 65, "fr": 64, "x1": 2, "x2": 2, "x3": 2, "x4": 2}))


def test_one_document_is_its_own_root(spark):
    check(spark, made_up({"en": 1}))
    check(spark, made_up({None: 3}))


def test_odd_rows(spark):
    rows = [(None, None, None, None, None, None, None)] * 3 + [(5, "a", "en", 1, "A", "r", 1)] * 10 + [
        (5, "b", "en", 1, "A" * 100_000, "r", 1), (0, "", "", 0, "", "", 0), (None, "a", "en", 1, "A", None, None)]
    check(spark, rows)
    assert merkle_manifest(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_full_table(spark, sf0001):
    rows = [r.asDict() for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    assert sorted((tuple(r) for r in document_manifest(spark, sf0001).collect()), key=str) == plain_manifest(rows)
