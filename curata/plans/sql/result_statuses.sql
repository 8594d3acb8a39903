SELECT r.result_id, r.run_id, r.metric_name,
       arg_max({'v': e.status}, {'at': e.ts, 'seq': e.seq}).v AS status,
       max(e.ts) AS status_since
FROM run_results r
LEFT JOIN run_events e ON e.run_id = r.run_id AND e.kind = 'status' AND e.ts <= r.created_at
GROUP BY ALL
