"""Detector runs compared on made-up boxes, against a plain comparison of each with each."""

import random
from collections import Counter

from featherlens import jobs
from featherlens.operators.run_comparison import compared_boxes, outcomes_by_label

SCHEMA = "path string, bbox array<int>, label string"


def agree(a, b):
    if a == b:
        return True
    if min(a[2] - a[0], a[3] - a[1], b[2] - b[0], b[3] - b[1]) <= 0:
        return False
    wide, high = min(a[2], b[2]) - max(a[0], b[0]), min(a[3], b[3]) - max(a[1], b[1])
    area = lambda r: (r[2] - r[0]) * (r[3] - r[1])
    return wide > 0 and high > 0 and 2 * wide * high >= area(a) + area(b) - wide * high


def plain(old, new):
    rows = []
    for path, box, label in old:
        labels = {n[2] for n in new if n[0] == path and agree(box, n[1])}
        rows.append((path, tuple(box), label, "kept" if label in labels else "relabelled" if labels else "lost"))
    for path, box, label in new:
        found = any(o[0] == path and agree(o[1], box) for o in old)
        rows.append((path, tuple(box), label, "found" if found else "gained"))
    return Counter(rows)


def test_equals_plain_comparison(spark):
    random.seed(4)

    def boxes(n):
        for _ in range(n):
            x, y = random.randint(-20, 40), random.randint(-5, 20)
            yield (random.choice("ab"), [x, y, x + random.randint(-1, 34), y + random.randint(0, 17)], random.choice(["cat", "dog", None]))

    old = [*boxes(250), ("a", [0, 0, 8, 8], "cat"), ("a", [0, 0, 8, 8], "cat"), ("c", [-2**31, -2**31, 2**31 - 1, 2**31 - 1], "x")]
    new = [*boxes(250), ("a", [0, 0, 8, 4], "dog"), ("c", [-2**31, -2**31, 2**31 - 1, 2**31 - 1], "x"), *old[:20]]
    got = compared_boxes(spark.createDataFrame(old, SCHEMA), spark.createDataFrame(new, SCHEMA)).collect()
    assert Counter((r.path, tuple(r.bbox), r.label, r.outcome) for r in got) == plain(old, new)


def test_a_run_equals_itself(spark, sf001, odd_dir):
    for base in (sf001, odd_dir):
        boxes = jobs.detected_boxes(spark, base)
        rows = jobs.compare_detector_runs(boxes, boxes).collect()
        assert rows and all(r.old_boxes == r.new_boxes == r.kept and r.relabelled == r.lost == r.gained == 0 for r in rows)


def test_empty_runs(spark):
    none, one = spark.createDataFrame([], SCHEMA), spark.createDataFrame([("a", [0, 0, 1, 1], "cat")], SCHEMA)
    assert outcomes_by_label(compared_boxes(none, none)).collect() == []
    assert [tuple(r) for r in outcomes_by_label(compared_boxes(one, none)).collect()] == [("cat", 1, 0, 0, 0, 1, 0)]
    assert [tuple(r) for r in outcomes_by_label(compared_boxes(none, one)).collect()] == [("cat", 0, 1, 0, 0, 0, 1)]
