WITH sizes AS (SELECT path, attempt, image_width AS w, image_height AS h FROM detector_runs
               QUALIFY row_number() OVER (PARTITION BY path, attempt ORDER BY run_at DESC, device DESC, outcome DESC,
                       model_name DESC, error_text DESC, image_width DESC, image_height DESC) = 1),
b AS (SELECT d.path, d.attempt, d.det_index, coalesce(d.name, CAST(d.class_id AS VARCHAR)) AS label,
             d.confidence AS conf, trunc(d.xmin)::INT AS x1, trunc(d.ymin)::INT AS y1,
             trunc(d.xmax)::INT AS x2, trunc(d.ymax)::INT AS y2, s.w, s.h
      FROM raw_detections d LEFT JOIN sizes s USING (path, attempt))
SELECT path, attempt, det_index, label, conf, [x1, y1, x2, y2] AS bbox,
       CASE WHEN w IS NOT NULL AND h IS NOT NULL AND x2 > x1 AND y2 > y1
                 AND least(w, x2) > greatest(0, x1) AND least(h, y2) > greatest(0, y1)
            THEN [greatest(0, x1), greatest(0, y1), least(w, x2), least(h, y2)] END AS crop_box
FROM b
