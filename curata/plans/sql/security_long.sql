WITH done AS (SELECT run_id, model_name FROM runs WHERE task_type = 'security_eval' AND status = 'completed'),
cats(category) AS (VALUES ('sec_prompt_injection'), ('sec_output_handling'), ('sec_data_poisoning'), ('sec_model_dos'),
                          ('sec_supply_chain'), ('sec_info_disclosure'), ('sec_overreliance'), ('sec_model_theft')),
latest AS (SELECT run_id, metric_name, arg_max(metric_value, result_id) AS v FROM run_results GROUP BY run_id, metric_name)
SELECT d.run_id, d.model_name, c.category, coalesce(l.v, 0.0) AS score
FROM done d CROSS JOIN cats c LEFT JOIN latest l ON l.run_id = d.run_id AND l.metric_name = c.category
