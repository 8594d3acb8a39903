WITH e AS (SELECT DISTINCT ON (run_id, seq) * FROM run_events WHERE kind = 'link')
SELECT run_id,
       arg_max_null(mlflow_run_id, seq) AS mlflow_run_id,
       arg_max(mlflow_model_name, seq) FILTER (WHERE mlflow_model_name IS NOT NULL) AS mlflow_model_name,
       arg_max(mlflow_model_version, seq) FILTER (WHERE mlflow_model_version IS NOT NULL) AS mlflow_model_version
FROM e GROUP BY run_id
