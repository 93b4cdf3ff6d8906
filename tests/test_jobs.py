"""Remaining jobs checked against DuckDB over verified intermediate tables, or by round trips."""

import os

import pytest
from pyspark.sql import functions as F

from featherlens import jobs
from tests.helpers import assert_same_rows, duckdb_over, rows_of_duckdb, rows_of_spark

BLANK = r"^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$"
STRIP = r"^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$"


@pytest.fixture(scope="module")
def text_con(spark, sf001):
    con = duckdb_over(sf001)
    text = jobs.text_stage(spark, sf001)
    con.register("text", text.withColumn("emotions", F.to_json("emotions")).toPandas())
    crops = jobs._crops(jobs._t(spark, sf001), False).drop("crop")
    con.register("crops", crops.toPandas())
    return con


def test_filter_detections(spark, sf001, text_con):
    sql = f"""SELECT 'detected' AS mode, path, detection_id FROM text WHERE detection_id >= 0
              UNION ALL SELECT 'boxed', path, detection_id FROM text WHERE bbox IS NOT NULL
              UNION ALL SELECT 'cropped', path, detection_id FROM text WHERE coalesce(has_crop, false)
              UNION ALL SELECT 'cropped_text', path, detection_id FROM text
                        WHERE coalesce(has_crop, false) AND NOT regexp_matches(ocr_text, '{BLANK}')"""
    df = jobs.filter_detections(spark, sf001)
    assert_same_rows(rows_of_spark(df, df.columns), rows_of_duckdb(text_con, sql, df.columns))


def test_export_annotation_sample(spark, sf001, text_con):
    sql = f"""SELECT path, detection_id, filename, label, ocr_text, ocr_global_text FROM text
              WHERE NOT regexp_matches(ocr_text, '{BLANK}') ORDER BY path, detection_id LIMIT 500"""
    df = jobs.export_annotation_sample(spark, sf001)
    assert_same_rows(rows_of_spark(df, df.columns), rows_of_duckdb(text_con, sql, df.columns))


def test_stage_funnel(spark, sf001, text_con):
    sql = f"""SELECT 'source' AS stage, count(*)::BIGINT AS images, NULL::BIGINT AS rows,
                     count(DISTINCT nullif(regexp_extract(path, '/images/([^/]*)/', 1), ''))::BIGINT AS groups,
                     NULL::BIGINT AS labels, NULL::DOUBLE AS ok_share, NULL::DOUBLE AS text_share
              FROM image_files WHERE regexp_matches(path, '\\.(jpg|jpeg|png)$')
              UNION ALL SELECT 'vision', count(DISTINCT path), count(*), NULL, count(DISTINCT label),
                     count(*) FILTER (WHERE status = 'ok')::DOUBLE / count(*), NULL FROM text
              UNION ALL SELECT 'text', count(DISTINCT path), count(*), NULL, NULL, NULL,
                     count(*) FILTER (WHERE NOT regexp_matches(ocr_text, '{BLANK}') OR NOT regexp_matches(ocr_global_text, '{BLANK}'))::DOUBLE / count(*) FROM text
              UNION ALL SELECT 'final', count(DISTINCT path), count(*), NULL, NULL, NULL, NULL FROM text"""
    df = jobs.stage_funnel(spark, sf001)
    assert_same_rows(rows_of_spark(df, df.columns), rows_of_duckdb(text_con, sql, df.columns))


def test_upsert_features(spark, sf001, text_con):
    records = jobs.postprocess_features(spark, sf001).select("path", "detection_id", "label", "status").distinct()
    text_con.register("existing", records.toPandas())
    sql = """SELECT path, detection_id, label, status, 'new' AS source FROM text
             UNION ALL SELECT path, detection_id, label, status, 'existing' FROM existing
             WHERE path NOT IN (SELECT path FROM text)"""
    df = jobs.upsert_features(spark, sf001)
    assert_same_rows(rows_of_spark(df, df.columns), rows_of_duckdb(text_con, sql, df.columns))


def test_upsert_is_idempotent(spark):
    from featherlens.operators.merge import upsert_by_path

    old = spark.createDataFrame([("a", 0, "x"), ("b", 0, "y"), ("b", 1, "z")], "path string, detection_id int, label string")
    new = spark.createDataFrame([("b", 0, "w"), ("c", -1, None)], "path string, detection_id int, label string")
    once = upsert_by_path(old, new)
    twice = upsert_by_path(once.drop("source"), new)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert sorted((r.path, r.detection_id, r.source) for r in once.collect()) == [
        ("a", 0, "existing"), ("b", 0, "new"), ("c", -1, "new")]


def test_single_pass_features(spark, sf001, text_con):
    con = duckdb_over(sf001)
    con.register("crops1", jobs._t(spark, sf001).image_files.limit(0).toPandas())
    df = jobs.single_pass_features(spark, sf001)
    sql = f"""
    WITH runs AS (SELECT DISTINCT * FROM detector_runs),
    scannable AS (SELECT path FROM image_files WHERE regexp_matches(path, '\\.(jpg|jpeg|png)$')),
    a1 AS (SELECT * FROM runs WHERE attempt = 1 AND path IN (SELECT path FROM scannable)
           QUALIFY row_number() OVER (PARTITION BY path ORDER BY run_at DESC, device DESC, outcome DESC,
                   model_name DESC, error_text DESC, image_width DESC, image_height DESC) = 1),
    imgs AS (SELECT DISTINCT path FROM runs WHERE path IN (SELECT path FROM scannable)),
    kept AS (SELECT d.path, d.det_index, (row_number() OVER (PARTITION BY d.path ORDER BY d.det_index) - 1)::INT AS detection_id,
                    coalesce(d.name, CAST(d.class_id AS VARCHAR)) AS label, d.confidence AS conf
             FROM raw_detections d JOIN a1 ON d.path = a1.path AND d.attempt = 1
             WHERE a1.outcome = 'ok' AND d.confidence >= 0.25),
    recs AS (SELECT path, detection_id, det_index, label, conf FROM kept
             UNION ALL SELECT path, -1, NULL, NULL, NULL FROM imgs WHERE path NOT IN (SELECT path FROM kept))
    SELECT r.path, r.detection_id, r.label, r.conf,
           CASE WHEN a1.outcome IS DISTINCT FROM 'ok' THEN a1.error_text END AS error
    FROM recs r LEFT JOIN a1 USING (path)"""
    cols = ["path", "detection_id", "label", "conf", "error"]
    assert_same_rows(rows_of_spark(df, cols), rows_of_duckdb(con, sql, cols))
    bad = df.filter(~((F.col("embedding_text") == F.coalesce(F.nullif("ocr_text", F.lit("")), F.nullif("ocr_global_text", F.lit("")), F.lit(""))))).count()
    assert bad == 0


def test_ocr_with_metadata_and_audit(spark, sf001):
    con = duckdb_over(sf001)
    sql = f"""
    WITH imgs AS (SELECT path, regexp_extract(path, '/images/([^/]*)/', 1) AS subreddit,
                         regexp_extract(path, '([^/]+\\.(jpg|jpeg|png))$', 1) AS filename
                  FROM image_files WHERE regexp_matches(path, '\\.(jpg|jpeg|png)$')),
    t AS (SELECT path, coalesce(string_agg(text, ' ' ORDER BY token_index NULLS FIRST, text NULLS FIRST, confidence NULLS FIRST) FILTER (WHERE error IS NULL), '') AS text,
                 min(error) AS error FROM ocr_tokens WHERE det_index IS NULL GROUP BY path)
    SELECT i.filename, i.path, i.subreddit,
           CASE WHEN t.error IS NOT NULL THEN '' ELSE regexp_replace(coalesce(t.text, ''), '{STRIP}', '', 'g') END AS extracted_text,
           t.error AS ocr_error, m.post_title, m.score, m.num_comments, m.upvote_ratio, m.created_utc, m.author
    FROM imgs i LEFT JOIN t USING (path) LEFT JOIN post_metadata m ON m.filename = i.filename"""
    df = jobs.ocr_with_metadata(spark, sf001)
    assert_same_rows(rows_of_spark(df, df.columns), rows_of_duckdb(con, sql, df.columns))
    con.register("ocr", df.toPandas())
    audit = jobs.ocr_audit(spark, sf001)
    a_sql = """SELECT count(*)::BIGINT AS rows, count(DISTINCT path)::BIGINT AS images,
                      count(*) FILTER (WHERE extracted_text = '')::BIGINT AS empty_text,
                      count(*) FILTER (WHERE filename NOT IN (SELECT filename FROM post_metadata WHERE filename IS NOT NULL))::BIGINT AS metadata_misses
               FROM ocr"""
    assert_same_rows(rows_of_spark(audit, audit.columns), rows_of_duckdb(con, a_sql, audit.columns))


def test_consolidate_metadata_round_trip(spark, sf001):
    df = jobs.consolidate_metadata(spark, sf001)
    exp = jobs._t(spark, sf001).post_metadata
    assert_same_rows(rows_of_spark(df, df.columns), rows_of_spark(exp, exp.columns))


def test_write_partitioned_and_split_embeddings(spark, sf001):
    con = duckdb_over(sf001)
    df = jobs.write_partitioned(spark, sf001)
    sql = """SELECT path, nullif(regexp_extract(path, '/images/([^/]*)/', 1), '') AS subreddit,
                    regexp_extract(path, '([^/]+\\.(jpg|jpeg|png))$', 1) AS filename
             FROM image_files WHERE regexp_matches(path, '\\.(jpg|jpeg|png)$')"""
    assert_same_rows(rows_of_spark(df, df.columns), rows_of_duckdb(con, sql, df.columns))
    vec = jobs.split_embeddings(spark, sf001)
    v_sql = """SELECT path, detection_id, any_value(embedding) AS embedding,
                      CASE WHEN any_value(embedding) IS NOT NULL THEN len(any_value(embedding)) END::INT AS dim
               FROM record_embeddings GROUP BY path, detection_id"""
    assert_same_rows(rows_of_spark(vec, vec.columns), rows_of_duckdb(con, v_sql, vec.columns))


def test_write_crops_and_crop_path(spark, sf001):
    store = {(r.path, r.detection_id): r for r in jobs.write_crops(spark, sf001).collect()}
    crops = {(r.path, r.detection_id): r for r in jobs.crop_regions_job(spark, sf001).collect()}
    paths = {(r.path, r.detection_id): r.crop_path for r in jobs.crop_path(spark, sf001).collect()}
    assert store.keys() == crops.keys() == paths.keys()
    for k, s in store.items():
        c = crops[k]
        if c.has_crop:
            x1, y1, x2, y2 = c.crop_box
            assert (s.crop_width, s.crop_height) == (x2 - x1, y2 - y1)
            assert bytes(s.crop) == bytes(c.crop) and len(s.crop) == 3 * (x2 - x1) * (y2 - y1)
            assert s.crop_path == paths[k] and s.crop_path.endswith(f"__det_{k[1]}.jpg")
        else:
            assert s.crop is None and s.crop_width is None and s.crop_path is None and paths[k] is None


def test_crop_path_example(spark):
    from featherlens.functions.paths import crop_path
    df = spark.createDataFrame([("file:/d/images/cats/a.b.png", 2), ("noparent.png", 0), ("file:///x/y/z", 1)],
                               "path string, detection_id int")
    got = [r[0] for r in df.select(crop_path("path", "detection_id", "/c")).collect()]
    assert got == ["/c/cats/a.b__det_2.jpg", "/c/unknown/noparent__det_0.jpg", "/c/y/z__det_1.jpg"]


def test_flatten_layout(spark, sf001):
    con = duckdb_over(sf001)
    df = jobs.flatten_layout(spark, sf001)
    rows = {r.path: r for r in df.collect()}
    files = [r.path for r in jobs._t(spark, sf001).image_files.select("path").collect()]
    import re
    def clean(d):
        for s in (" (1)", " (2)", " (3)"):
            d = d.replace(s, "")
        d = d.strip(" \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0")
        if d.endswith("_fil"):
            d = d[:-4]
        return {"blackpeopletwittere": "blackpeopletwitter"}.get(d, d)
    exp = {}
    for p in files:
        if "/images/" not in p or not re.search(r"\.(jpg|jpeg|png)$", p.lower()):
            continue
        parts = p.split("/images/", 1)[1].split("/")
        groups = [clean(d) for d in parts[:-1] if clean(d) != ""]
        if groups:
            exp[p] = (groups[0], f"/data/images_flat/{groups[0]}/{parts[-1]}")
    assert set(rows) == set(exp)
    dests = [v[1] for v in exp.values()]
    for p, (g, d) in exp.items():
        assert (rows[p].subreddit, rows[p].dest_path, rows[p].collides) == (g, d, dests.count(d) > 1)


def test_texts_and_faces_of_crops(spark, sf0001):
    crops = {(r.path, r.detection_id): r for r in jobs._crops(jobs._t(spark, sf0001)).collect()}
    texts, faces = {}, {}
    for r in jobs._t(spark, sf0001).ocr_tokens.filter("det_index is not null and error is null").collect():
        texts.setdefault((r.path, r.det_index), []).append((r.token_index, r.text))
    for r in jobs._t(spark, sf0001).face_scores.filter("face_index = 0").collect():
        faces[r.path, r.det_index] = r.emotions
    read = {(r.path, r.detection_id): r.ocr_text for r in jobs.ocr_crops(spark, sf0001).collect()}
    assert read == {key: " ".join(t for _, t in sorted(texts.get((key[0], r.det_index), []))) if r.has_crop else ""
                    for key, r in crops.items()}
    seen = {(r.path, r.detection_id): r.emotions for r in jobs.face_emotions(spark, sf0001).collect()}
    assert seen == {key: faces.get((key[0], r.det_index)) for key, r in crops.items() if r.has_crop}
