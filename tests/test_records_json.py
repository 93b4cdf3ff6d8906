"""Stored payload parsing against Python's json module."""

import json
import math

import pytest

from featherlens import jobs
from featherlens.functions.records_json import RECORD_FIELDS
from featherlens.operators import records as rec
from tests.helpers import norm


def py_records(payload):
    if payload is None:
        return None
    try:
        value = json.loads(payload)
    except ValueError:
        return None
    if not isinstance(value, list):
        return None
    return [e for e in value if isinstance(e, dict)]


def _typed(value, dtype):
    if value is None:
        return None
    if dtype == "int":
        return int(value) if isinstance(value, int) and not isinstance(value, bool) else None
    if dtype == "double":
        return float(value) if isinstance(value, (int, float)) and not isinstance(value, bool) else None
    if dtype == "boolean":
        return value if isinstance(value, bool) else None
    if dtype == "string":
        return value if isinstance(value, str) else None
    if dtype == "array<int>":
        return [int(x) for x in value] if isinstance(value, list) else None
    if dtype == "array<float>":
        return [round(float(x), 5) for x in value] if isinstance(value, list) else None
    if dtype == "map<string,double>":
        return {k: float(x) for k, x in value.items()} if isinstance(value, dict) else None
    raise AssertionError(dtype)


def _stored(spark, base):
    return jobs._t(spark, base).stage_dumps


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_postprocess_matches_python_json(spark, sf001, scale):
    import os

    base = os.path.join(os.path.dirname(sf001), scale)
    stored = _stored(spark, base).filter("stage = 'b'")
    expected = []
    for row in stored.collect():
        for r in py_records(row["payload"]) or []:
            vals = [row["path"], row["filename"], row["subreddit"]]
            for name, dtype in RECORD_FIELDS:
                vals.append(_typed(r.get(name), dtype))
            expected.append(tuple(norm(v) for v in vals))
    got = []
    for row in jobs.postprocess_features(spark, base).collect():
        vals = list(row)
        emb_pos = 3 + [n for n, _ in RECORD_FIELDS].index("embedding")
        if vals[emb_pos] is not None:
            vals[emb_pos] = [round(float(x), 5) for x in vals[emb_pos]]
        got.append(tuple(norm(v) for v in vals))
    assert sorted(got, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_records_json_round_trip(spark, sf001, scale):
    import os

    base = os.path.join(os.path.dirname(sf001), scale)
    rows = jobs.records_json(spark, base).collect()
    stored = {(r["path"], r["stage"], r["payload"]) for r in _stored(spark, base).collect()}
    by_key = {}
    for p, s, payload in stored:
        by_key.setdefault((p, s), []).append(py_records(payload))
    for r in rows:
        options = by_key[(r["path"], r["stage"])]
        back = json.loads(r["records_json"])
        assert len(back) == r["n_records"]
        match = [o for o in options if (o is not None) == r["parsed"] and len(o or []) == r["n_records"]]
        assert match, r
        want = match[0] or []
        for a, b in zip(back, want):
            assert list(a) == list(b)
            for k in a:
                x, y = a[k], b[k]
                if isinstance(y, float) and math.isnan(y):
                    assert x in ("NaN",) or (isinstance(x, float) and math.isnan(x))
                else:
                    assert x == y


def test_stage_json_audit_counts(spark, sf001):
    rows = {r["stage"]: r for r in jobs.stage_json_audit(spark, sf001).collect()}
    exp = {}
    for row in _stored(spark, sf001).collect():
        e = exp.setdefault(row["stage"], dict(rows=0, null_payload=0, blank=0, not_array=0, empty_array=0,
                                              skipped_elements=0, records=0))
        e["rows"] += 1
        p = row["payload"]
        if p is None:
            e["null_payload"] += 1
            continue
        if p.strip() == "":
            e["blank"] += 1
            continue
        try:
            v = json.loads(p)
        except ValueError:
            v = None
        if not isinstance(v, list):
            e["not_array"] += 1
            continue
        objs = [x for x in v if isinstance(x, dict)]
        e["records"] += len(objs)
        e["skipped_elements"] += len(v) - len(objs)
        if not objs:
            e["empty_array"] += 1
    assert {k: {c: r[c] for c in exp[k]} for k, r in rows.items()} == exp


def test_parse_edge_cases(spark):
    # Payloads made up for the test: each kind of damage a stored payload may carry.
    payloads = [None, "", "bad", "[]", '{"detection_id":0}', '[{"detection_id":0},7]', '[{"a":1},{"b"',
                "[{'detection_id': 0}]", '[{"conf": NaN}, "x", null, ["y"], "{\\"detection_id\\": 5}"]', "  [{}]"]
    df = spark.createDataFrame([(f"p{i}", f"f{i}", "g", p) for i, p in enumerate(payloads)],
                               "path string, filename string, subreddit string, payload string")
    out = {r["path"]: r for r in rec.records_json(df.withColumn("stage", df.subreddit)).collect()}
    assert [out[f"p{i}"]["n_records"] for i in range(len(payloads))] == [0, 0, 0, 0, 0, 1, 0, 0, 1, 1]
    assert [out[f"p{i}"]["parsed"] for i in range(len(payloads))] == [
        False, False, False, True, False, True, False, False, True, True]
    cols = rec.explode_to_columns(df).collect()
    assert sorted((r["path"], r["detection_id"]) for r in cols) == [("p5", 0), ("p8", None), ("p9", None)]
    conf = [r["conf"] for r in cols if r["path"] == "p8"][0]
    assert math.isnan(conf)
