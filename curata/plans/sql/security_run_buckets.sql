SELECT run_id, model_name, status,
       CASE WHEN status IN ('completed', 'failed') THEN status ELSE 'active' END AS bucket
FROM runs WHERE task_type = 'security_eval'
