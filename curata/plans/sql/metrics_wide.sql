SELECT run_id,
       arg_max(metric_value, result_id) FILTER (WHERE metric_name = 'faithfulness') AS faithfulness,
       arg_max(metric_value, result_id) FILTER (WHERE metric_name = 'answer_relevancy') AS answer_relevancy,
       arg_max(metric_value, result_id) FILTER (WHERE metric_name = 'context_precision') AS context_precision,
       arg_max(metric_value, result_id) FILTER (WHERE metric_name = 'context_recall') AS context_recall,
       arg_max(metric_value, result_id) FILTER (WHERE metric_name = 'ml_score') AS ml_score
FROM run_results
WHERE metric_name IN ('faithfulness', 'answer_relevancy', 'context_precision', 'context_recall', 'ml_score')
GROUP BY run_id
