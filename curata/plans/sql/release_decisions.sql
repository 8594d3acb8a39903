WITH s AS (
  SELECT run_id, arg_max(metric_value, result_id) AS v FROM run_results WHERE metric_name = 'ml_score' GROUP BY run_id),
a AS (
  SELECT run_id, arg_max(message, seq) AS msg
  FROM (SELECT DISTINCT ON (run_id, seq) * FROM run_events WHERE kind = 'approval' AND message IN ('approved', 'rejected')) GROUP BY run_id),
j AS (
  SELECT s.run_id, CASE WHEN isnan(s.v) THEN 0.0 ELSE s.v END AS ml_score,
         CASE a.msg WHEN 'approved' THEN TRUE WHEN 'rejected' THEN FALSE END AS approved
  FROM s LEFT JOIN a USING (run_id))
SELECT run_id, ml_score, approved,
       CASE WHEN round(CAST(CAST(ml_score AS VARCHAR) AS DECIMAL(38, 18)), 4) < 0.7 THEN 'rejected'
            WHEN approved = FALSE THEN 'rejected' WHEN approved THEN 'go_prod' ELSE 'waiting' END AS decision,
       CASE WHEN round(CAST(CAST(ml_score AS VARCHAR) AS DECIMAL(38, 18)), 4) < 0.7 THEN 'Archived'
            WHEN approved = FALSE THEN 'Archived' WHEN approved THEN 'Production' END AS stage
FROM j
