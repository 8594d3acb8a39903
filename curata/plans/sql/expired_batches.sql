SELECT d.name AS source_id, q.batch_id, max(q.landed_at) AS last_landed_at, count(*) AS lines
FROM qa_lines q JOIN datasets d ON d.dataset_id = q.dataset_id AND d.dataset_type = 'train'
GROUP BY d.name, q.batch_id
HAVING max(q.landed_at) <= TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 31 DAY
