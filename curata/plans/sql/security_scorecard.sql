WITH done AS (SELECT run_id, model_name, created_at FROM runs WHERE task_type = 'security_eval' AND status = 'completed'),
l AS (SELECT run_id, metric_name, arg_max(metric_value, result_id) AS v FROM run_results GROUP BY run_id, metric_name),
p AS (
  SELECT d.run_id, d.model_name, strftime(d.created_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') AS date,
         max(v) FILTER (WHERE metric_name = 'sec_prompt_injection') AS a1, max(v) FILTER (WHERE metric_name = 'sec_output_handling') AS a2,
         max(v) FILTER (WHERE metric_name = 'sec_data_poisoning') AS a3, max(v) FILTER (WHERE metric_name = 'sec_model_dos') AS a4,
         max(v) FILTER (WHERE metric_name = 'sec_supply_chain') AS a5, max(v) FILTER (WHERE metric_name = 'sec_info_disclosure') AS a6,
         max(v) FILTER (WHERE metric_name = 'sec_overreliance') AS a7, max(v) FILTER (WHERE metric_name = 'sec_model_theft') AS a8,
         max(v) FILTER (WHERE metric_name = 'ml_sec_score') AS a9
  FROM done d LEFT JOIN l ON l.run_id = d.run_id GROUP BY d.run_id, d.model_name, d.created_at)
SELECT run_id, model_name, date,
       round(CAST(CAST(coalesce(a1, 0.0) AS VARCHAR) AS DECIMAL(38, 18)), 4)::DOUBLE AS sec_prompt_injection,
       round(CAST(CAST(coalesce(a2, 0.0) AS VARCHAR) AS DECIMAL(38, 18)), 4)::DOUBLE AS sec_output_handling,
       round(CAST(CAST(coalesce(a3, 0.0) AS VARCHAR) AS DECIMAL(38, 18)), 4)::DOUBLE AS sec_data_poisoning,
       round(CAST(CAST(coalesce(a4, 0.0) AS VARCHAR) AS DECIMAL(38, 18)), 4)::DOUBLE AS sec_model_dos,
       round(CAST(CAST(coalesce(a5, 0.0) AS VARCHAR) AS DECIMAL(38, 18)), 4)::DOUBLE AS sec_supply_chain,
       round(CAST(CAST(coalesce(a6, 0.0) AS VARCHAR) AS DECIMAL(38, 18)), 4)::DOUBLE AS sec_info_disclosure,
       round(CAST(CAST(coalesce(a7, 0.0) AS VARCHAR) AS DECIMAL(38, 18)), 4)::DOUBLE AS sec_overreliance,
       round(CAST(CAST(coalesce(a8, 0.0) AS VARCHAR) AS DECIMAL(38, 18)), 4)::DOUBLE AS sec_model_theft,
       round(CAST(CAST(coalesce(a9, 0.0) AS VARCHAR) AS DECIMAL(38, 18)), 4)::DOUBLE AS ml_sec_score
FROM p
