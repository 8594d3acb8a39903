SELECT run_id, metric, count(score) AS scored,
       avg(CASE WHEN isnan(score) THEN 0.0 ELSE score END) AS mean_score
FROM sample_scores GROUP BY run_id, metric
