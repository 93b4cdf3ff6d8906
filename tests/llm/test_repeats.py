import random

from featherlens.llm.repeats import remove_repeats


def plain(rows):
    """Every 100-byte string is looked up among all earlier ones."""
    seen, out = set(), {}
    for i, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data) + 1)
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(data[at:at + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out[i] = len(data), sum(gone), sum(gone[k] and not gone[k - 1] for k in range(len(data))), kept
    return out


def test_equals_a_lookup_of_all_strings(spark):
    random.seed(4)
    passages = ["".join(random.choices("abc de", k=random.randint(80, 400))) for _ in range(12)]
    rows = [(i, "".join(random.choice(passages)[random.randint(0, 60):] for _ in range(random.randint(1, 5)))) for i in range(40)]
    rows += [(50, "a" * 400), (51, "ab" * 130 + "x" * 99), (52, None), (53, ""), (54, "q" + "ab" * 60), (55, "é" * 120)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == plain(rows)


def test_odd_rows(odd_docs, no_docs):
    rows = remove_repeats(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert all(bytes(r.kept) == b"" for r in rows if r.doc_id in (2, 3, 5))
    assert remove_repeats(no_docs).count() == 0
