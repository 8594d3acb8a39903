WITH e AS (SELECT DISTINCT ON (run_id, seq) * FROM run_events WHERE kind IN ('log', 'error'))
SELECT run_id,
       string_agg(CASE WHEN kind = 'error' THEN 'ERROR: ' ELSE '' END || coalesce(message, '') || chr(10), '' ORDER BY seq) AS logs
FROM e GROUP BY run_id
