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
  WHERE f.outcome = 'ok' AND d.confidence >= 0.25),
prev AS (SELECT r.path, r.outcome FROM runs r JOIN fa ON r.path = fa.path WHERE r.attempt < fa.attempt
         QUALIFY row_number() OVER (PARTITION BY r.path ORDER BY r.attempt DESC, r.run_at DESC, r.device DESC,
                 r.outcome DESC, r.model_name DESC, r.error_text DESC, r.image_width DESC, r.image_height DESC) = 1),
errs AS (SELECT path, string_agg(error_text, '; cpu_retry=' ORDER BY attempt, run_at, device, outcome, model_name, error_text) AS yolo_error
         FROM runs WHERE error_text IS NOT NULL GROUP BY path),
per AS (SELECT path, list({'label': label, 'conf': conf, 'bbox': bbox} ORDER BY detection_id) AS detections
        FROM kept GROUP BY path)
SELECT f.path, coalesce(p.detections, []) AS detections,
       CASE WHEN f.outcome = 'ok' AND pv.outcome = 'oom' THEN 'cpu_fallback_after_oom'
            WHEN f.outcome = 'ok' AND p.detections IS NOT NULL THEN 'ok'
            WHEN f.outcome = 'ok' THEN f.device
            WHEN f.outcome = 'error' AND pv.outcome = 'oom' THEN 'oom_fallback_failed'
            WHEN f.outcome = 'unavailable' THEN 'yolo_unavailable'
            WHEN f.outcome = 'oom' THEN 'oom'
            ELSE 'yolo_error' END AS status,
       e.yolo_error
FROM fin f LEFT JOIN per p USING (path) LEFT JOIN prev pv USING (path) LEFT JOIN errs e USING (path)
