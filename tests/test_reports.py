"""Reports and derived jobs against DuckDB over verified record tables, and approximate jobs against exact answers."""

import json
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from featherlens import jobs
from tests.helpers import assert_same_rows, duckdb_over, norm, rows_of_duckdb, rows_of_spark

BLANK = r"^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$"
VALID = "embedding IS NOT NULL AND len(embedding) > 0 AND list_bool_or(list_transform(embedding, lambda x: x <> 0))"

RECORD_SQL = {
    "status_counts": "SELECT status, count(*)::BIGINT AS n FROM records GROUP BY status",
    "error_counts": "SELECT count(error)::BIGINT AS n_error, count(yolo_error)::BIGINT AS n_yolo_error FROM records",
    "top_labels": """SELECT (row_number() OVER (ORDER BY n DESC, label))::INT AS rank, label, n FROM (
                       SELECT coalesce(label, '<<NA>>') AS label, count(*)::BIGINT AS n FROM records GROUP BY 1)
                     ORDER BY n DESC, label LIMIT 15""",
    "confidence_stats": """SELECT avg(conf) AS mean, median(conf) AS median, min(conf) AS min, max(conf) AS max,
                             count(conf)::BIGINT AS n FROM records WHERE conf IS NOT NULL AND NOT isnan(conf)""",
    "ocr_coverage": f"""SELECT count(*)::BIGINT AS rows,
        count(*) FILTER (WHERE ocr_text IS NOT NULL AND NOT regexp_matches(ocr_text, '{BLANK}'))::BIGINT AS n_ocr_text,
        (count(*) FILTER (WHERE ocr_text IS NOT NULL AND NOT regexp_matches(ocr_text, '{BLANK}')))::DOUBLE / nullif(count(*), 0) AS share_ocr_text,
        count(*) FILTER (WHERE ocr_global_text IS NOT NULL AND NOT regexp_matches(ocr_global_text, '{BLANK}'))::BIGINT AS n_global_text,
        (count(*) FILTER (WHERE ocr_global_text IS NOT NULL AND NOT regexp_matches(ocr_global_text, '{BLANK}')))::DOUBLE / nullif(count(*), 0) AS share_global_text
        FROM records""",
    "embedding_health": f"""SELECT coalesce(list_sort(list_distinct(list(len(embedding)) FILTER (WHERE embedding IS NOT NULL))), [])::INT[] AS dims,
        (count(*) FILTER (WHERE {VALID}))::BIGINT AS n_valid,
        (count(*) FILTER (WHERE {VALID}))::DOUBLE / nullif(count(*), 0) AS share_valid,
        (count(*) > 0 AND count(*) FILTER (WHERE {VALID}) = 0) AS all_zero FROM records""",
    "run_summary": f"""SELECT count(DISTINCT path)::BIGINT AS images, count(*)::BIGINT AS records, count(error)::BIGINT AS error_rows,
        (count(*) FILTER (WHERE ocr_text IS NOT NULL AND NOT regexp_matches(ocr_text, '{BLANK}')))::DOUBLE / nullif(count(*), 0) AS ocr_share,
        (count(*) FILTER (WHERE {VALID}))::DOUBLE / nullif(count(*), 0) AS embedding_share FROM records""",
    "error_rows": """(SELECT 'error' AS kind, path, detection_id, filename, status, error AS message FROM records
                      WHERE error IS NOT NULL ORDER BY path, detection_id LIMIT 5)
                     UNION ALL
                     (SELECT 'yolo_error', path, detection_id, filename, status, yolo_error FROM records
                      WHERE yolo_error IS NOT NULL ORDER BY path, detection_id LIMIT 3)""",
}

VISION_SQL = {
    "group_feature_profile": """SELECT subreddit, count(DISTINCT path)::BIGINT AS images, count(*)::BIGINT AS records,
        count(*) FILTER (WHERE detection_id >= 0)::BIGINT AS detections,
        count(*) FILTER (WHERE label = 'person')::BIGINT AS persons,
        avg(conf) FILTER (WHERE detection_id >= 0) AS mean_conf,
        count(*) FILTER (WHERE emotions IS NOT NULL)::BIGINT AS faces FROM vision GROUP BY subreddit""",
    "emotion_by_group": """WITH c AS (SELECT subreddit, dominant_emotion, count(*)::BIGINT AS n
                                      FROM vision WHERE dominant_emotion IS NOT NULL GROUP BY subreddit, dominant_emotion)
        SELECT subreddit, dominant_emotion, n, n::DOUBLE / sum(n) OVER (PARTITION BY subreddit) AS share FROM c""",
    "color_profile_by_label": """SELECT label, count(*)::BIGINT AS n, avg(r_mean) AS r_mean, avg(g_mean) AS g_mean,
        avg(b_mean) AS b_mean, avg(v_mean) AS v_mean FROM vision WHERE r_mean IS NOT NULL GROUP BY label""",
}


def _base(sf001, scale):
    return os.path.join(os.path.dirname(sf001), scale)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(RECORD_SQL))
def test_record_reports(spark, sf001, scale, name):
    base = _base(sf001, scale)
    con = duckdb_over(base)
    records = jobs.postprocess_features(spark, base)
    con.register("records", records.toPandas())
    df = getattr(jobs, name)(spark, base)
    assert_same_rows(rows_of_spark(df, df.columns), rows_of_duckdb(con, RECORD_SQL[name], df.columns))


@pytest.mark.parametrize("name", sorted(VISION_SQL))
def test_vision_reports(spark, sf001, name):
    con = duckdb_over(sf001)
    vision = jobs.vision_stage(spark, sf001).withColumn("emotions", F.to_json("emotions"))
    con.register("vision", vision.toPandas())
    df = getattr(jobs, name)(spark, sf001)
    assert_same_rows(rows_of_spark(df, df.columns), rows_of_duckdb(con, VISION_SQL[name], df.columns))


def test_explode_to_map_values(spark, sf001):
    rows = jobs.explode_to_map(spark, sf001).collect()
    assert rows
    for r in rows:
        rec = json.loads(r["feat_json"])
        assert set(r["feat"]) == set(rec)
        for k, v in rec.items():
            got = r["feat"][k]
            if v is None:
                assert got is None
            elif isinstance(v, str):
                assert got == v
            else:
                back = json.loads(got)
                if isinstance(v, float) and math.isnan(v):
                    continue
                assert norm(back) == norm(v), (k, got, v)


def test_approx_label_distinct_within_bounds(spark, sf001):
    base = _base(sf001, "sf0.1")
    approx = {r["label"]: r for r in jobs.approx_label_distinct(spark, base).collect()}
    con = duckdb_over(base)
    from featherlens.oracles import oracle_queries
    exact = {r[0]: r for r in con.sql(oracle_queries()["approx_label_distinct"]).fetchall()}
    assert set(approx) == set(exact)
    for label, (lab, n_boxes, images) in exact.items():
        a = approx[label]
        assert a["n_boxes"] == n_boxes
        tol = 0.05 * images if images >= 100 else 5
        assert abs(a["approx_images"] - images) <= tol


def test_approx_quantiles_rank_bounds(spark, sf001):
    base = _base(sf001, "sf0.1")
    got = jobs.approx_confidence_quantiles(spark, base).collect()
    confs = {}
    for r in jobs.box_overlays(spark, base).join(jobs._kept(jobs._t(spark, base)).select("path", "detection_id", "conf"),
                                                 ["path", "detection_id"]).select("label", "conf").collect():
        confs.setdefault(r["label"], []).append(r["conf"])
    for r in got:
        vals = sorted(confs[r["label"]])
        n = len(vals)
        assert r["n"] == n
        for p, q in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == q]
            assert ranks and min(abs(k - target) for k in ranks) <= math.ceil(0.01 * n)


def test_pca_needs_ten_rows(spark):
    rows = [(f"p{i}", 0, [float(i + 1), 1.0, 0.0]) for i in range(9)]
    df = spark.createDataFrame(rows, "path string, detection_id int, embedding array<float>")
    from featherlens.operators.projection import pca_embeddings
    assert pca_embeddings(df, dim=3).count() == 0
