SELECT run_id, status,
       CASE status WHEN 'pending' THEN 0.0 WHEN 'training' THEN 0.33 WHEN 'security_scanning' THEN 0.5
                   WHEN 'evaluating' THEN 0.66 WHEN 'completed' THEN 1.0 WHEN 'failed' THEN 1.0 END::DOUBLE AS progress,
       status IN ('completed', 'failed') AS finished
FROM runs
