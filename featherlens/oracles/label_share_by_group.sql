WITH runs AS (SELECT DISTINCT * FROM detector_runs),
fin AS (SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY path ORDER BY attempt DESC, run_at DESC, device DESC,
        outcome DESC, model_name DESC, error_text DESC, image_width DESC, image_height DESC) = 1),
kept AS (
  SELECT d.path, coalesce(d.name, CAST(d.class_id AS VARCHAR)) AS label
  FROM raw_detections d JOIN fin f ON d.path = f.path AND d.attempt = f.attempt
  WHERE f.outcome = 'ok' AND d.confidence >= 0.25
    AND d.path IN (SELECT path FROM image_files WHERE regexp_matches(path, '\.(jpg|jpeg|png)$'))),
counts AS (
  SELECT regexp_extract(path, '/images/([^/]*)/', 1) AS subreddit, label,
         count(*)::BIGINT AS boxes, count(DISTINCT path)::BIGINT AS images
  FROM kept GROUP BY 1, 2)
SELECT subreddit, label, boxes, images, boxes / sum(boxes) OVER (PARTITION BY subreddit) AS share FROM counts
