WITH done AS (SELECT run_id FROM runs WHERE task_type = 'security_eval' AND status = 'completed'),
s AS (SELECT run_id, arg_max(metric_value, result_id) AS ml_sec_score FROM run_results
      WHERE metric_name = 'ml_sec_score' AND run_id IN (SELECT run_id FROM done) GROUP BY run_id)
SELECT run_id, ml_sec_score,
       CASE WHEN NOT isnan(ml_sec_score) AND ml_sec_score >= 0.7 THEN 'green'
            WHEN NOT isnan(ml_sec_score) AND ml_sec_score >= 0.4 THEN 'orange' ELSE 'red' END AS band
FROM s
