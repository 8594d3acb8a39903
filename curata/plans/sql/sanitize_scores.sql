SELECT run_id, sample_id, metric,
       CASE WHEN score IS NULL OR isnan(score) OR isinf(score) THEN 0.0 ELSE score END AS score
FROM sample_scores
