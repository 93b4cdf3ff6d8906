"""Feature ranking, the model of what goes viral, themes and merges into a stored table."""

import os
import random
import time

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from featherlens.functions.vectors import l2_norm, unit_vector
from featherlens.operators.merge import merge_into_table
from featherlens.operators.themes import theme_clusters
from featherlens.operators.virality import FACTORS, fit_virality, is_test_post, score_factors, score_posts
from featherlens.sources.stage_tables import write_partitioned

POSTS = ("filename string, score double, posted_hour int, detections long, persons long, faces long, h_mean double, "
         "s_mean double, v_mean double, text_length long, embedding array<double>")


def plain_ranks(values):
    return [sum(v < x for v in values) + (values.count(x) + 1) / 2 for x in values]


def plain_correlation(pairs):
    if len({x for x, _ in pairs}) < 2 or len({y for _, y in pairs}) < 2:
        return None
    return float(np.corrcoef(*(plain_ranks(list(side)) for side in zip(*pairs)))[0, 1])


def made_up_posts(n):
    """Made-up posts: a third has the same score and hour, one feature has a single value, another is always missing."""
    random.seed(2)
    rows = []
    for k in range(n):
        v, hot = random.gauss(100, 30), k % 3 == 0
        rows.append((f"{k}.jpg", 5.0 if hot else v + random.gauss(0, 20), 7 if hot else random.randrange(24),
                     random.randrange(4), 1, random.choice((None, 0, 1)), None, random.choice((0.1, 0.10000001)), v,
                     random.randrange(100), None if k % 7 == 0 else [random.random() for _ in range(384)]))
    return rows


def test_factors_equal_plain_rank_correlations(spark):
    rows = made_up_posts(400)
    got = {r.feature: r for r in score_factors(spark.createDataFrame(rows, POSTS)).collect()}
    assert set(got) == set(FACTORS)
    for at, name in enumerate(FACTORS, 2):
        pairs = [(round(row[at], 6), round(row[1], 6)) for row in rows if row[at] is not None]
        want = plain_correlation(pairs)
        assert got[name].posts == len(pairs)
        assert got[name].correlation == (None if want is None else pytest.approx(want, abs=1e-9))
    order = sorted(FACTORS, key=lambda f: (got[f].correlation is None, -round(abs(got[f].correlation or 0), 9), f))
    assert [got[f].strength_rank for f in order] == list(range(1, 9)) and order[0] == "v_mean"
    doubled = spark.createDataFrame([(row[0], row[1] * 2, *row[2:]) for row in rows], POSTS)
    assert {r.feature: r.strength_rank for r in score_factors(doubled).collect()} == {f: r.strength_rank for f, r in got.items()}


def test_factors_without_posts(spark):
    got = score_factors(spark.createDataFrame([], POSTS)).collect()
    assert [(r.feature, r.posts, r.correlation) for r in sorted(got)] == [(f, 0, None) for f in sorted(FACTORS)]


def test_model_learns_and_can_be_loaded_again(spark, tmp_path):
    posts = spark.createDataFrame(made_up_posts(900), POSTS).withColumn(
        "score", F.when(F.col("text_length") < 95, F.col("v_mean")))
    fitted = fit_virality(posts, str(tmp_path / "model"))
    assert fitted.area_under_curve > 0.9
    unseen = posts.filter(is_test_post())
    again = score_posts(PipelineModel.load(str(tmp_path / "model")), unseen)
    assert sorted(again.select("filename", "probability").collect()) == sorted(
        fitted.probabilities(unseen).select("filename", "probability").collect())


def records_of(spark, vectors):
    rows = [(f"{k}.jpg", 0, [float(x) for x in v]) for k, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "path string, detection_id int, embedding array<float>")


def test_records_lie_nearest_to_their_own_theme(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((12, 6)).repeat(60, axis=0) + rng.standard_normal((720, 6)) * 0.4
    vectors[:240] = vectors[0]  # a third of all records is one vector
    got = {r.path: r for r in theme_clusters(records_of(spark, vectors), k=9, dim=6).collect()}
    units = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    cluster = np.array([got[f"{k}.jpg"].cluster for k in range(720)])
    assert set(cluster) == set(range(9)) and len(set(cluster[:240])) == 1
    centres = np.array([units[cluster == c].mean(axis=0) for c in range(9)])
    gaps = np.linalg.norm(units[:, None] - centres, axis=2)
    own = gaps[np.arange(720), cluster]
    assert (own <= gaps.min(axis=1) + 1e-6).mean() >= 0.99
    assert np.allclose(own, [got[f"{k}.jpg"].distance for k in range(720)], atol=1e-6)


def test_few_vectors_are_themes_of_their_own(spark):
    rows = theme_clusters(records_of(spark, [[1, 0], [0, 1], [2, 0], [0, 0]]), k=3, dim=2).collect()
    got = {r.path: r for r in rows}
    assert len(rows) == 3 and got["0.jpg"].cluster == got["2.jpg"].cluster != got["1.jpg"].cluster
    assert all(r.distance < 1e-6 for r in rows)
    assert theme_clusters(records_of(spark, [[0, 0]]), k=3, dim=2).count() == 0


def test_long_vectors_are_scaled_in_linear_time(spark):
    long = spark.range(1, 9).select(F.transform(F.sequence(F.lit(1), F.lit(40_000)), lambda x: F.col("id") * x).alias("v"))
    start = time.monotonic()
    lengths = [r[0] for r in long.select(l2_norm(unit_vector("v"))).collect()]
    assert np.allclose(lengths, 1) and len(lengths) == 8
    assert time.monotonic() - start < 10


def test_merge_leaves_the_files_of_other_groups_alone(spark, tmp_path):
    table = str(tmp_path / "table")
    schema = "path string, detection_id int, subreddit string"
    old = [("a/1", 0, "a"), ("a/1", 1, "a"), ("a/2", 0, "a"), ("b/1", 0, "b"), ("1", 0, "")]
    write_partitioned(spark.createDataFrame(old, schema).withColumn("source", F.lit("existing")), table)
    files = lambda group: sorted(os.listdir(f"{table}/subreddit={group}"))
    untouched = files("b")
    new = spark.createDataFrame([("a/1", 7, "a"), ("c/1", 0, "c"), ("1", 5, "")], schema)
    want = {("a/1", 7, "new"), ("a/2", 0, "existing"), ("b/1", 0, "existing"), ("c/1", 0, "new"), ("1", 5, "new")}
    for _ in range(2):  # the second merge changes nothing
        merge_into_table(table, new)
        rows = spark.read.parquet(table).select("path", "detection_id", "source").collect()
        assert len(rows) == 5 and set(map(tuple, rows)) == want
        assert files("b") == untouched
