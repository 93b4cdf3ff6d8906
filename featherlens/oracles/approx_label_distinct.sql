WITH runs AS (SELECT DISTINCT * FROM detector_runs),
fa AS (SELECT path, max(attempt) AS attempt FROM runs GROUP BY path),
fin AS (SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY path ORDER BY attempt DESC, run_at DESC, device DESC,
        outcome DESC, model_name DESC, error_text DESC, image_width DESC, image_height DESC) = 1),
kept AS (
  SELECT d.path, d.det_index,
         (row_number() OVER (PARTITION BY d.path ORDER BY d.det_index) - 1)::INT AS detection_id,
         coalesce(d.name, CAST(d.class_id AS VARCHAR)) AS label, d.confidence AS conf,
         [trunc(d.xmin)::INT, trunc(d.ymin)::INT, trunc(d.xmax)::INT, trunc(d.ymax)::INT] AS bbox
  FROM raw_detections d JOIN fin f ON d.path = f.path AND d.attempt = f.attempt
  WHERE f.outcome = 'ok' AND d.confidence >= 0.25)
SELECT label, count(*)::BIGINT AS n_boxes, count(DISTINCT path)::DOUBLE AS approx_images FROM kept GROUP BY label
