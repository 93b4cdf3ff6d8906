WITH runs AS (SELECT DISTINCT * FROM detector_runs),
agg AS (SELECT path, count(DISTINCT attempt) AS attempts, bool_or(outcome = 'oom') AS had_oom FROM runs GROUP BY path),
fin AS (SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY path ORDER BY attempt DESC, run_at DESC, device DESC,
        outcome DESC, model_name DESC, error_text DESC, image_width DESC, image_height DESC) = 1)
SELECT f.path, f.attempt AS final_attempt, f.device, f.outcome, f.model_name, f.run_at, a.attempts::BIGINT AS attempts, a.had_oom
FROM fin f JOIN agg a USING (path)
