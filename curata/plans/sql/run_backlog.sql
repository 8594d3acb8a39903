WITH s AS (
  SELECT run_id, task_type, status, created_at,
         CASE WHEN status = 'pending' AND task_type = 'finetune' THEN 'training'
              WHEN status = 'pending' AND task_type = 'eval_only' THEN 'evaluation'
              WHEN status = 'evaluating' THEN 'evaluation'
              WHEN status = 'pending' AND task_type = 'security_eval' THEN 'security'
              WHEN status = 'pending' THEN 'unroutable' END AS stage
  FROM runs)
SELECT stage,
       row_number() OVER (PARTITION BY stage ORDER BY CASE WHEN status = 'pending' THEN 0 ELSE 1 END,
                          created_at DESC, run_id DESC) AS position,
       run_id, task_type, status
FROM s WHERE stage IS NOT NULL
