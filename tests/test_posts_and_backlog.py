"""Posts beside image features, unfinished images, text search and metadata headers, on small made-up tables."""

import pytest
from pyspark.sql import functions as F
from featherlens.operators.backlog import backlog
from featherlens.operators.posts import post_features, post_score
from featherlens.tables import SCHEMAS


def test_scores(spark):
    given = {"37": 37.0, " 1.2k ": 1200.0, "-3K": -3000.0, "+4.5": 4.5, "N/A": None, "": None, "1.": None,
             ".5": None, "k": None, "1e3": None, "1 2": None, None: None}
    df = spark.createDataFrame([(s,) for s in given], "s string").select("s", post_score("s").alias("n"))
    assert {r.s: r.n for r in df.collect()} == given


def test_post_features(spark):
    records = spark.createDataFrame([
        ("p/a.png", "g", "a.png", 0, "person", {"happy": 1.0}, 10.0, 1.0, 2.0, " hi\n", [1.0, 0.0]),
        ("p/a.png", "g", "a.png", 1, "cat", None, 20.0, 3.0, 4.0, " hi\n", [0.0, 2.0]),
        ("p/a.png", "g", "a.png", 2, "cat", None, None, None, None, " hi\n", [0.0, 0.0]),
        ("p/b.png", "g", "b.png", -1, None, None, None, None, None, "", None)],
        "path string, subreddit string, filename string, detection_id int, label string, emotions map<string,double>, "
        "h_mean double, s_mean double, v_mean double, ocr_global_text string, embedding array<float>")
    records = records.withColumn("embedding", F.when(F.size("embedding") > 0, F.concat(
        "embedding", F.array_repeat(F.lit(0.0).cast("float"), 382))))
    posts = spark.createDataFrame(
        [("a.png", "1k", "7200"), ("a.png", "1k", "7200"), ("a.png", "x", "7200"), ("b.png", "2", "soon"), (None, "3", "0")],
        "filename string, score string, created_utc string")
    a, b = sorted(post_features(records, posts).collect(), key=lambda r: r.path)
    assert a[3:12] == (1000.0, 2, 3, 1, 1, 15.0, 2.0, 3.0, 2) and a.embedding[:3] == [0.5, 1.0, 0.0]
    assert b[3:] == (2.0, None, 0, 0, 0, None, None, None, 0, None)


def test_backlog(spark):
    def table(name, rows, columns):
        made = spark.createDataFrame(rows, columns)
        types = dict(part.strip().split(" ", 1) for part in SCHEMAS[name].split(", "))
        return made.select(*[(F.col(c) if c in made.columns else F.lit(None)).cast(t).alias(c) for c, t in types.items()])

    names = ["new", "failed", "broken", "open", "done"]
    images = table("image_files", [(f"/images/g/{n}.png", 5) for n in names] + [("/images/g/empty.png", 0)],
                   "path string, length long")
    runs = table("detector_runs", [
        ("/images/g/failed.png", 1, "ok", 9, "2024-01-01"), ("/images/g/failed.png", 2, "error", 9, "2024-01-02"),
        ("/images/g/broken.png", 1, "error", None, "2024-01-01"), ("/images/g/open.png", 1, "ok", 9, "2024-01-01"),
        ("/images/g/open.png", 1, "ok", 9, "2024-01-01"), ("/images/g/done.png", 1, "ok", 9, "2024-01-01")],
        "path string, attempt int, outcome string, image_width int, run_at string")
    raw = table("raw_detections", [("/images/g/open.png", 1, k, 0.9) for k in (0, 1, 2)],
                "path string, attempt int, det_index int, confidence double")
    vectors = table("record_embeddings", [("/images/g/open.png", 0, [0.0]), ("/images/g/open.png", 1, []),
                                          ("/images/g/done.png", -1, [1.0])],
                    "path string, detection_id int, embedding array<double>")
    got = {r.path[10:-4]: (r.subreddit, r.next_step, r.records_missing) for r in backlog(images, runs, raw, vectors).collect()}
    assert got == {"new": ("g", "vision", None), "failed": ("g", "retry", None), "broken": ("g", "text", 1),
                   "open": ("g", "text", 2)}
