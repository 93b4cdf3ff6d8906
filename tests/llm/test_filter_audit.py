import random
import re
from itertools import permutations

import featherlens.llm.filter_audit as audit
from featherlens.llm.filter_audit import TextTrie, document_filter_audit, filter_interactions


def plain_audit(docs, labels):
    """Every order applied filter by filter to lists of rows."""
    first, good, toxic = {}, set(), set()
    for i, _, text in docs:
        order = (i is None, i or 0)
        first[text or ""] = min(first.get(text or "", order), order)
    for i, quality, bad in labels:
        good |= {i} if quality == 1 and i is not None else set()
        toxic |= {i} if bad == 1 and i is not None else set()
    fails = []
    for i, _, text in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails.append({name for name, failed in {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": first[text] < (i is None, i or 0)}.items() if failed})
    out = []
    for part in {source or "" for _, source, _ in docs}:
        mine = [(row[0], failed) for row, failed in zip(docs, fails, strict=True) if (row[1] or "") == part]
        removed_by, rows = dict.fromkeys("ABCDE", 0), []
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [(i, failed) for i, failed in left if name in failed]
                left = [(i, failed) for i, failed in left if name not in failed]
                all_fails = [failed for _, failed in mine if name in failed]
                removed_by[name] += len(gone)
                rows.append((part, "".join(order), step, len(left), len(gone), len(all_fails) - len(gone),
                             sum(failed == {name} for failed in all_fails), sum(i in good for i, _ in gone),
                             sum(i in toxic for i, _ in gone)))
        out += [(*row, removed_by[row[1][row[2] - 1]]) for row in rows]
    return sorted(out)


def made_up_rows(n):
    """Made-up texts that fail the filters in every combination, with copies and odd rows."""
    random.seed(4)
    rows = [(None, None, None), (None, "a", ""), (7, "a", None), (7, "a", "twice"), (7, "a", "twice")]
    for k in range(n):
        if k % 4 == 3:
            rows.append((k, random.choice("ab"), random.choice(rows)[2]))
            continue
        words = random.choices([f"w{j}" for j in range(random.choice((8, 5000)))], k=random.choice((5, 49, 50, 80)))
        text = random.choice((" ", "\n", "\x0b")).join(words)
        text = text.upper() if k % 3 else text
        rows.append((k, random.choice(("a", "b", None, "")), text + random.choice(("", "", "|", "é x"))))
    random.shuffle(rows)
    return rows


def test_counts_equal_those_of_filters_run_in_every_order(spark, monkeypatch):
    docs = made_up_rows(600)
    labels = [(k, k % 2, int(k % 5 == 0)) for k in range(0, 600, 3)] + [(3, 0, 1), (None, 1, 1), (9, None, None)]
    docs_frame = spark.createDataFrame([(*row, 1, "x") for row in docs],
                                       "doc_id long, source string, text string, mask int, part string").repartition(5)
    labels_frame = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    want = plain_audit(docs, labels)
    assert sorted(map(tuple, filter_interactions(docs_frame, labels_frame).collect())) == want
    monkeypatch.setattr(audit, "TRIE_CHARS", 300)  # prefixes of several lengths, and tries that start afresh
    assert sorted(map(tuple, filter_interactions(docs_frame, labels_frame).collect())) == want


def test_a_full_table(spark, sf0001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "source", "text").collect()]
    labels = [tuple(r) for r in spark.read.parquet(f"{sf0001}/labels.parquet").select("doc_id", "quality", "toxic").collect()]
    assert sorted(map(tuple, document_filter_audit(spark, sf0001).collect())) == plain_audit(docs, labels)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert filter_interactions(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


def test_trie_finds_earlier_texts_whatever_their_prefixes():
    random.seed(1)
    trie, seen = TextTrie(), {}
    for _ in range(3000):
        text, number = "".join(random.choices("ab", k=random.randint(0, 9))), random.randint(0, 99)
        assert trie.add(text, number) == (seen.get(text, 100) < number)
        seen[text] = min(seen.get(text, 100), number)
