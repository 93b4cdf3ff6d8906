"""Vision and text stages against DuckDB over the same tables (image sizes from the verified PNG reader)."""

import os

import pytest

from featherlens import jobs
from featherlens.plans.extraction import VISION_COLUMNS
from tests.helpers import assert_same_rows, duckdb_over, rows_of_duckdb, rows_of_spark

STRIP = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

VISION_SQL = """
WITH runs AS (SELECT DISTINCT * FROM detector_runs),
scannable AS (SELECT path FROM image_files WHERE regexp_matches(path, '\\.(jpg|jpeg|png)$')),
fa AS (SELECT path, max(attempt) AS attempt FROM runs WHERE path IN (SELECT path FROM scannable) GROUP BY path),
fin AS (SELECT * FROM runs WHERE path IN (SELECT path FROM fa) QUALIFY row_number() OVER (PARTITION BY path ORDER BY attempt DESC, run_at DESC, device DESC,
        outcome DESC, model_name DESC, error_text DESC, image_width DESC, image_height DESC) = 1),
prev AS (SELECT r.path, r.outcome FROM runs r JOIN fa ON r.path = fa.path WHERE r.attempt < fa.attempt
         QUALIFY row_number() OVER (PARTITION BY r.path ORDER BY r.attempt DESC, r.run_at DESC, r.device DESC,
                 r.outcome DESC, r.model_name DESC, r.error_text DESC, r.image_width DESC, r.image_height DESC) = 1),
errs AS (SELECT path, string_agg(error_text, '; cpu_retry=' ORDER BY attempt, run_at, device, outcome, model_name, error_text) AS yolo_error
         FROM runs WHERE error_text IS NOT NULL GROUP BY path),
kept AS (
  SELECT d.path, d.det_index,
         (row_number() OVER (PARTITION BY d.path ORDER BY d.det_index) - 1)::INT AS detection_id,
         coalesce(d.name, CAST(d.class_id AS VARCHAR)) AS label, d.confidence AS conf,
         [trunc(d.xmin)::INT, trunc(d.ymin)::INT, trunc(d.xmax)::INT, trunc(d.ymax)::INT] AS bbox
  FROM raw_detections d JOIN fin f ON d.path = f.path AND d.attempt = f.attempt
  WHERE f.outcome = 'ok' AND d.confidence >= 0.25),
crops AS (
  SELECT k.*, (NOT dec.decode_error AND least(dec.width, bbox[3]) > greatest(0, bbox[1])
               AND least(dec.height, bbox[4]) > greatest(0, bbox[2])) AS has_crop
  FROM kept k JOIN decoded dec USING (path)),
faces AS (
  SELECT path, det_index, max(CASE WHEN face_index = 0 THEN emotions END) AS emotions,
         CASE WHEN bool_or(error IS NOT NULL) THEN true END AS fer_error
  FROM face_scores GROUP BY path, det_index),
recs AS (
  SELECT f.path, c.detection_id, c.det_index, c.label, c.conf, c.bbox, c.has_crop FROM fin f JOIN crops c USING (path)
  UNION ALL
  SELECT f.path, -1, NULL, NULL, NULL, NULL, NULL FROM fin f WHERE f.path NOT IN (SELECT path FROM kept))
SELECT /*extra*/ r.path, regexp_extract(r.path, '/images/([^/]*)/', 1) AS subreddit,
       regexp_extract(r.path, '([^/]+\\.(jpg|jpeg|png))$', 1) AS filename,
       r.detection_id, r.label, r.conf, r.bbox,
       CASE WHEN f.outcome = 'ok' AND pv.outcome = 'oom' THEN 'cpu_fallback_after_oom'
            WHEN f.outcome = 'ok' AND r.detection_id >= 0 THEN 'ok'
            WHEN f.outcome = 'ok' THEN f.device
            WHEN f.outcome = 'error' AND pv.outcome = 'oom' THEN 'oom_fallback_failed'
            WHEN f.outcome = 'unavailable' THEN 'yolo_unavailable'
            WHEN f.outcome = 'oom' THEN 'oom'
            ELSE 'yolo_error' END AS status,
       e.yolo_error, r.has_crop,
       CASE WHEN r.has_crop THEN fc.emotions END AS emotions,
       CASE WHEN r.has_crop AND cardinality(fc.emotions) > 0 THEN
            map_keys(fc.emotions)[list_position(map_values(fc.emotions), list_max(map_values(fc.emotions)))] END AS dominant_emotion,
       CASE WHEN r.has_crop THEN fc.fer_error END AS fer_error
FROM recs r JOIN fin f USING (path) LEFT JOIN prev pv USING (path) LEFT JOIN errs e USING (path)
LEFT JOIN faces fc ON fc.path = r.path AND fc.det_index = r.det_index
"""

TEXT_SQL = """
WITH v AS (SELECT * FROM vision),
t AS (SELECT path, det_index,
             coalesce(string_agg(text, ' ' ORDER BY token_index NULLS FIRST, text NULLS FIRST, confidence NULLS FIRST) FILTER (WHERE error IS NULL), '') AS text
      FROM ocr_tokens GROUP BY path, det_index),
emb AS (SELECT path, detection_id, any_value(embedding) AS embedding FROM record_embeddings GROUP BY ALL),
j AS (
  SELECT v.path, v.detection_id,
         CASE WHEN v.detection_id >= 0 AND v.has_crop THEN coalesce(tc.text, '') ELSE '' END AS ocr_text,
         coalesce(tg.text, '') AS ocr_global_text, v.label, v.filename, e.embedding
  FROM v LEFT JOIN t tc ON tc.path = v.path AND tc.det_index = v.det_index
  LEFT JOIN t tg ON tg.path = v.path AND tg.det_index IS NULL
  LEFT JOIN emb e ON e.path = v.path AND e.detection_id = v.detection_id)
SELECT path, detection_id, ocr_text, ocr_global_text,
       coalesce(nullif(ocr_text, ''), nullif(ocr_global_text, ''), nullif(label, ''), nullif(filename, ''),
                nullif(regexp_extract(path, '([^/]*)$', 1), '')) AS embedding_text,
       embedding
FROM j
"""


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_vision_stage_matches_sql(spark, sf001, scale):
    base = os.path.join(os.path.dirname(sf001), scale)
    con = duckdb_over(base)
    decoded = jobs.decode_images(spark, base).select("path", "width", "height", "decode_error").toPandas()
    con.register("decoded", decoded)
    cols = [c for c in VISION_COLUMNS if not c.endswith(("_mean", "_std"))]
    df = jobs.vision_stage(spark, base)
    assert_same_rows(rows_of_spark(df, cols), rows_of_duckdb(con, VISION_SQL, cols))
    bad = df.filter("(r_mean IS NULL) = coalesce(has_crop, false)").count()
    assert bad == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_text_stage_matches_sql(spark, sf001, scale):
    base = os.path.join(os.path.dirname(sf001), scale)
    con = duckdb_over(base)
    decoded = jobs.decode_images(spark, base).select("path", "width", "height", "decode_error").toPandas()
    con.register("decoded", decoded)
    vision = con.sql(VISION_SQL.replace("/*extra*/", "r.det_index,")).df()
    con.register("vision", vision)
    text = jobs.text_stage(spark, base)
    assert text.count() == len(vision)
    cols = ["path", "detection_id", "ocr_text", "ocr_global_text", "embedding_text", "embedding"]
    assert_same_rows(rows_of_spark(text, cols), rows_of_duckdb(con, TEXT_SQL, cols))
