import random
import re
from collections import Counter

from featherlens.llm.components import connected_components
from featherlens.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes, unit_counts


def weights(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return Counter(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))) if words else Counter()


def plain_classes(rows):
    """Classes by comparing all pairs."""
    root = {i: i for i, _ in rows}

    def top(i):
        return i if root[i] == i else top(root[i])

    bags = {i: weights(text) for i, text in rows}
    texts = dict(rows)
    for a, _ in rows:
        for b, _ in rows:
            if a < b and ((texts[a] or "") == (texts[b] or "") or (bags[a] and (bags[a] & bags[b]).total()
                                                                   >= 0.8 * (bags[a] | bags[b]).total())):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    return {i: top(i) for i in root}


def test_classes_equal_those_of_all_pairs(spark):
    random.seed(5)
    words = [f"w{k}" for k in range(400)]
    rows = []
    for group in range(25):  # made-up texts with copies that have more and more changed words
        text = random.choices(words, k=random.choice([3, 8, 60, 200]))
        for copy in range(random.randint(1, 6)):
            changed = list(text)
            for _ in range(copy * len(text) // 120):
                changed[random.randrange(len(changed))] = random.choice(words)
            rows.append((len(rows), " ".join(changed)))
    rows += [(len(rows), None), (len(rows) + 1, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}
    assert got == plain_classes(rows)


def test_links_between_middle_texts_of_a_bucket_are_found(spark):
    """Made-up texts that share a long passage, so that large buckets hold many small classes."""
    random.seed(8)
    words = [f"w{k}" for k in range(5000)]
    passage = random.choices(words, k=140)
    rows = []
    for _ in range(60):
        own = random.choices(words, k=60)
        for _ in range(2):
            own = [*own[:-2], *random.choices(words, k=2)]
            rows.append((len(rows), " ".join(passage + own)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}
    assert got == plain_classes(rows)
    assert len(set(got.values())) > 50


def test_pairs_among_many_texts_with_a_common_passage(spark):
    """Made-up form letters: any two are 0.75 alike, those of a pair 0.81."""
    random.seed(3)
    words = [f"w{k}" for k in range(50_000)]
    passage = random.choices(words, k=172)
    rows = []
    for _ in range(400):
        own = random.choices(words, k=8)
        rows += [(len(rows) + k, " ".join(passage + own + random.choices(words, k=20))) for k in range(2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}
    assert got == {i: i - i % 2 for i, _ in rows}


def test_odd_rows(odd_docs, no_docs):
    rows = near_duplicate_classes(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert {(r.doc_id, r.class_id, r.kept) for r in rows if r.doc_id in (2, 3, 4, 5)} == {
        (2, 2, True), (3, 2, False), (4, 4, True), (5, 4, False)}
    kept = drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.filter("doc_id is not null").collect()) == [1, 1, 2, 4, 6, 7, 8]
    assert near_duplicate_classes(no_docs).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(200)] + [(1000, k) for k in range(1001, 1100)] + [(5000, 5000), (None, 3)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{k: 0 for k in range(201)}, **{k: 1000 for k in range(1000, 1100)}}


def test_near_copies_without_spaces(spark):
    """Made-up Chinese characters in a row; the copy differs in two."""
    random.seed(9)
    text = [chr(random.randrange(0x4E00, 0x9FFF)) for _ in range(600)]
    copy = [*text[:100], "不", *text[101:400], "不", *text[401:]]
    docs = spark.createDataFrame([(1, "".join(text)), (2, "".join(copy)), (3, "".join(reversed(text)))],
                                 "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()} == {1: 1, 2: 1, 3: 3}


def test_units_are_counted_in_all_texts(spark):
    """Made-up texts, 20,000 of them with one run of words in common."""
    docs = spark.range(20_000).selectExpr("concat('one two three four five ', id) AS text",
                                          "unhex(md5(string(id))) AS key")
    counts = unit_counts(docs)
    assert counts.max() >= 20_000
    assert counts.sum() == 40_000
