WITH m AS (
  SELECT run_id, metric, avg(CASE WHEN isnan(score) THEN 0.0 ELSE score END) AS mean_score
  FROM sample_scores GROUP BY run_id, metric),
w AS (
  SELECT run_id,
         max(mean_score) FILTER (WHERE metric = 'faithfulness') AS faithfulness,
         max(mean_score) FILTER (WHERE metric = 'answer_relevancy') AS answer_relevancy,
         max(mean_score) FILTER (WHERE metric = 'context_precision') AS context_precision,
         max(mean_score) FILTER (WHERE metric = 'context_recall') AS context_recall
  FROM m GROUP BY run_id),
s AS (
  SELECT *, round(CAST(CAST(0.30 * coalesce(faithfulness, 0) + 0.20 * coalesce(answer_relevancy, 0)
             + 0.25 * coalesce(context_precision, 0) + 0.25 * coalesce(context_recall, 0) AS VARCHAR) AS DECIMAL(38, 18)), 4)::DOUBLE AS ml_score
  FROM w)
SELECT run_id, faithfulness, answer_relevancy, context_precision, context_recall, ml_score,
       CASE WHEN ml_score >= 0.7 THEN 'validated' ELSE 'rejected' END AS verdict
FROM s
