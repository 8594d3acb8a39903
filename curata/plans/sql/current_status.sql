WITH e AS (SELECT DISTINCT ON (run_id, seq) * FROM run_events)
SELECT run_id,
       (arg_max({'s': status}, seq) FILTER (WHERE kind = 'status')).s AS status,
       arg_max(ts, seq) FILTER (WHERE kind = 'status' AND status IN ('completed', 'failed')) AS finished_at,
       arg_max(ts, seq) FILTER (WHERE kind IN ('status', 'log', 'error', 'link')) AS updated_at,
       count(DISTINCT seq) AS events
FROM e GROUP BY run_id
