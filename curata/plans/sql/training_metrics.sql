WITH w AS (
  SELECT run_id,
         arg_max(metric_value, result_id) FILTER (WHERE metric_name = 'train_loss') AS l,
         arg_max(metric_value, result_id) FILTER (WHERE metric_name = 'train_runtime') AS r,
         arg_max(metric_value, result_id) FILTER (WHERE metric_name = 'train_samples_per_second') AS s
  FROM run_results WHERE metric_name IN ('train_loss', 'train_runtime', 'train_samples_per_second')
  GROUP BY run_id),
c AS (
  SELECT run_id,
         CASE WHEN l IS NULL OR isnan(l) OR isinf(l) THEN 0.0 ELSE l END AS train_loss,
         CASE WHEN r IS NULL OR isnan(r) OR isinf(r) THEN 0.0 ELSE r END AS train_runtime,
         CASE WHEN s IS NULL OR isnan(s) OR isinf(s) THEN 0.0 ELSE s END AS train_samples_per_second
  FROM w)
SELECT run_id, train_loss, train_runtime, train_samples_per_second,
       CASE WHEN train_loss > 0 AND train_loss < 100 THEN exp(train_loss) ELSE 0.0 END AS perplexity
FROM c
