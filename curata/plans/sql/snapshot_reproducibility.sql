WITH f AS (
  SELECT run_id, trim(train_lakehouse_ref.snapshot_id) AS snap,
         lag(run_id) OVER (PARTITION BY experiment_name ORDER BY created_at, run_id) AS previous_run_id,
         lag(trim(train_lakehouse_ref.snapshot_id)) OVER (PARTITION BY experiment_name ORDER BY created_at, run_id) AS prev
  FROM runs WHERE task_type = 'finetune')
SELECT run_id, previous_run_id,
       CASE WHEN snap IS NULL OR snap = '' OR prev IS NULL OR prev = '' THEN 'missing'
            WHEN snap = prev THEN 'reproducible' ELSE 'mismatch' END AS verdict
FROM f WHERE previous_run_id IS NOT NULL
