SELECT row_number() OVER (ORDER BY created_at DESC, run_id DESC) AS position,
       run_id, experiment_name, model_name, task_type, status, created_at, updated_at, finished_at
FROM runs
