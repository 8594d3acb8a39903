WITH s AS (
  SELECT r.run_id, arg_max(r.metric_value, r.result_id) AS v
  FROM run_results r WHERE r.metric_name = 'ml_score' AND r.run_id IN (SELECT run_id FROM runs)
  GROUP BY r.run_id)
SELECT (SELECT count(*) FROM runs WHERE status IN ('training', 'evaluating', 'security_scanning')) AS active_runs,
       (SELECT avg(CASE WHEN isnan(v) THEN 0.0 ELSE v END) FROM s) AS mean_ml_score,
       (SELECT CASE WHEN count(*) FILTER (WHERE status IN ('completed', 'failed')) = 0 THEN NULL
                    ELSE (count(*) FILTER (WHERE status = 'completed'))::DOUBLE
                         / count(*) FILTER (WHERE status IN ('completed', 'failed')) END FROM runs) AS success_rate
