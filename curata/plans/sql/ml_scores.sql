WITH m AS (
  SELECT run_id, metric, avg(CASE WHEN isnan(score) THEN 0.0 ELSE score END) AS mean_score
  FROM sample_scores GROUP BY run_id, metric),
w AS (
  SELECT run_id,
         coalesce(max(mean_score) FILTER (WHERE metric = 'faithfulness'), 0) AS f,
         coalesce(max(mean_score) FILTER (WHERE metric = 'answer_relevancy'), 0) AS a,
         coalesce(max(mean_score) FILTER (WHERE metric = 'context_precision'), 0) AS p,
         coalesce(max(mean_score) FILTER (WHERE metric = 'context_recall'), 0) AS r
  FROM m GROUP BY run_id)
SELECT run_id, round(CAST(CAST(0.30 * f + 0.20 * a + 0.25 * p + 0.25 * r AS VARCHAR) AS DECIMAL(38, 18)), 4)::DOUBLE AS ml_score
FROM w
