"""Top words per group against a brute-force count in plain Python."""

import re
from collections import Counter, defaultdict

from featherlens.operators.terms import group_terms

TOKEN_SCHEMA = ("path string, det_index int, token_index int, box array<array<int>>, text string, "
                "confidence double, error string")


def brute_force(rows, k):
    occurrences = defaultdict(Counter)
    images = defaultdict(lambda: defaultdict(set))
    for path, det_index, _, _, text, _, error in rows:
        if det_index is not None or error is not None or text is None:
            continue
        m = re.search(r"/images/([^/]*)/", path)
        group = m.group(1) if m else ""
        for term in re.split(r"[^\w]+|_+", text.lower()):
            if term:
                occurrences[group][term] += 1
                images[group][term].add(path)
    out = []
    for group, counts in occurrences.items():
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
        out += [(group, i + 1, t, n, len(images[group][t])) for i, (t, n) in enumerate(ranked)]
    return sorted(out)


def test_group_terms_match_brute_force(spark):
    rows = [
        ("file:/data/images/cats/a.jpg", None, 0, None, "Cat cat, DOG!", 0.9, None),
        ("file:/data/images/cats/a.jpg", None, 1, None, "über café", 0.8, None),
        ("file:/data/images/cats/b.png", None, 0, None, "dog  cat\tbird", 0.7, None),
        # Crop text repeats the image's text and is not counted.
        ("file:/data/images/cats/b.png", 0, 0, None, "cat cat cat", 0.7, None),
        # A failed read and an empty or whitespace-only token count nothing.
        ("file:/data/images/cats/c.jpg", None, None, None, None, None, "reader failed"),
        ("file:/data/images/cats/c.jpg", None, 0, None, "   ", 0.5, None),
        ("file:/data/images/cats/c.jpg", None, 1, None, "", 0.5, None),
        ("file:/data/images/cats/c.jpg", None, None, None, None, 0.5, None),
        ("file:/data/images/dogs/d.jpg", None, 0, None, "Привет мир 2024", 0.6, None),
        ("file:/data/images/dogs/d.jpg", None, 0, None, "Привет мир 2024", 0.6, None),
        ("file:/data/other/e.jpg", None, 0, None, "outside any group", 0.6, None),
    ]
    # One large group with many tied words, so every slice holds several words and ties decide the order.
    rows += [(f"file:/data/images/big/{i % 7}.jpg", None, i, None, f"w{i % 40} w{i % 13} common", 0.5, None)
             for i in range(200)]
    df = spark.createDataFrame(rows, TOKEN_SCHEMA)
    for k in (1, 3, 10):
        got = sorted(tuple(r) for r in group_terms(df, k=k, slices=4).collect())
        assert got == brute_force(rows, k)


def test_group_terms_empty_input(spark):
    df = spark.createDataFrame([], TOKEN_SCHEMA)
    assert group_terms(df).count() == 0
