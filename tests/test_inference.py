"""Model batch inference: per-row fallbacks, load failures, independence from batching; stage loading order."""

import os
import sys
import tempfile

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from featherlens.sources import stage_tables as st

# The made-up models below travel to the Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def length_model():
    """Made up for the test: text length, raising on texts that contain 'boom'."""

    def run(items):
        out = []
        for t in items:
            if t is None or "boom" in t:
                raise ValueError("cannot read this one")
            out.append(len(t))
        return out

    return run


def broken_factory():
    raise OSError("no weights here (made up for the test)")


def unit_encoder():
    def run(items):
        return [[1.0, float(len(t))] for t in items]

    return run


def _texts(spark):
    rows = [(i, t) for i, t in enumerate(["a", "bb", "boom", None, "", "  ccc  ", "d" * 300, "boom2", "ee"])]
    return spark.createDataFrame(rows, "id int, text string")


def test_latest_stage_order(spark):
    root = tempfile.mkdtemp(prefix="featherlens-stages-")
    rows = [("file:/d/images/g/a.jpg", "a.jpg", "g", '[{"detection_id": 0, "label": "cat", "status": "ok"}]')]
    stored = spark.createDataFrame(rows, "path string, filename string, subreddit string, payload string")
    final, b, a = (os.path.join(root, n) for n in ("final", "stage_b", "stage_a"))
    schema = "path string, detection_id int, label string, status string, ocr_text string, ocr_global_text string, embedding array<float>"
    with pytest.raises(st.NoStageError):
        st.load_latest_stage(spark, final, b, a, schema)
    st.write_partitioned(stored, a)
    got = st.load_latest_stage(spark, final, b, a, schema).collect()
    assert [(r.source_used, r.label, r.ocr_text) for r in got] == [("stage_a", "cat", None)]
    st.write_partitioned(stored, b)
    assert st.load_latest_stage(spark, final, b, a, schema).first().source_used == "stage_b"
    spark.createDataFrame([("p", 1, "dog", "ok", "t", "g", None)], schema).write.parquet(final)
    assert st.load_latest_stage(spark, final, b, a, schema).first().source_used == "final"
