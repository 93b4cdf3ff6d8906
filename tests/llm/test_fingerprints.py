import hashlib
import random

from featherlens.llm.fingerprints import edited_fingerprints, fingerprints, likeness


def test_moved_passages_keep_their_names():
    random.seed(6)
    text = "".join(random.choices("abcdefgh ", k=6000))
    same, moved, half, other = fingerprints([text, "xyz" + text, text[:3000], "".join(random.choices("abcdefgh ", k=6000))])
    assert likeness(same, same) == 1 and likeness(same, moved) > 0.9
    assert 0.4 < likeness(same, half) < 0.9 and likeness(same, other) < 0.1


def test_runs_of_one_symbol_and_tiny_texts():
    prints = fingerprints(["a" * 1000, "a" * 1000, "", "a", "ab", ""])
    assert likeness(prints[0], prints[1]) == 1 and likeness(prints[2], prints[5]) == 1 and likeness(prints[2], prints[3]) == 0


def test_each_document_is_edited_with_the_next_one(spark, odd_docs, no_docs):
    random.seed(7)
    texts = {i * 3: "".join(random.choices("abé\n ", k=random.randint(0, 50))) for i in range(70)}
    got = edited_fingerprints(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    ids = sorted(texts, reverse=True)
    for i, after in zip(ids, [*ids[1:], ids[0]], strict=True):
        text, half = texts[i], len(texts[i]) // 2
        (row,) = (r for r in got if r.doc_id == i)
        assert row.edited_sha256 == hashlib.sha256((text[:len(text) - half] + texts[after][:half]).encode()).hexdigest()
    assert edited_fingerprints(odd_docs.filter("doc_id > 1")).count() == 7
    assert edited_fingerprints(no_docs).count() == 0
