WITH s AS (
  SELECT run_id, arg_max(metric_value, result_id) AS v FROM run_results WHERE metric_name = 'ml_score' GROUP BY run_id),
j AS (
  SELECT r.run_id, r.experiment_name, r.created_at, CASE WHEN isnan(s.v) THEN 0.0 ELSE s.v END AS score
  FROM runs r JOIN s USING (run_id)),
w AS (
  SELECT run_id, experiment_name,
         count(*) OVER win AS runs, avg(score) OVER win AS window_stat
  FROM j WINDOW win AS (PARTITION BY experiment_name ORDER BY created_at, run_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW))
SELECT run_id, experiment_name, runs::INTEGER AS runs, window_stat, window_stat < 0.5 AS degraded FROM w
