SELECT run_id, status, updated_at FROM runs
WHERE status IN ('training', 'evaluating', 'security_scanning')
  AND updated_at < TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 5 MINUTE
