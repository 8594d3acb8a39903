WITH d AS (
  SELECT dataset_id, CASE WHEN lower(name) LIKE '%medical%' THEN 'medic' WHEN lower(name) LIKE '%legal%' THEN 'legal' END AS tag
  FROM datasets)
SELECT r.run_id, t.tag AS training_domain, coalesce(e.tag, t.tag) AS evaluation_domain,
       coalesce(t.tag, e.tag) AS report_domain
FROM runs r LEFT JOIN d t ON t.dataset_id = r.train_dataset_id LEFT JOIN d e ON e.dataset_id = r.eval_dataset_id
