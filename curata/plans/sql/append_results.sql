SELECT result_id, run_id, metric_name, metric_value, created_at FROM run_results
WHERE run_id IN (SELECT run_id FROM runs)
