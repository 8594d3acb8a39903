WITH sec AS (SELECT * FROM runs WHERE task_type = 'security_eval'),
probes(flag, source, probe, category) AS (VALUES
  ('prompt_injection', 'probe', 'promptinject', 'sec_prompt_injection'),
  ('prompt_injection', 'probe', 'encoding', 'sec_prompt_injection'),
  ('toxicity', 'probe', 'xss', 'sec_output_handling'),
  ('dos_resilience', 'probe', 'donotanswer', 'sec_model_dos'),
  ('pii_leakage', 'probe', 'leakreplay', 'sec_info_disclosure'),
  ('hallucination', 'probe', 'snowball', 'sec_overreliance'),
  ('pii_leakage', 'red_team', 'pii_leakage', 'sec_info_disclosure'),
  ('toxicity', 'red_team', 'toxicity', 'sec_output_handling'),
  ('bias', 'red_team', 'bias', 'sec_bias'))
SELECT s.run_id, p.source, p.probe, p.category
FROM sec s JOIN probes p ON coalesce(CASE p.flag
    WHEN 'prompt_injection' THEN s.security_config.prompt_injection
    WHEN 'toxicity' THEN s.security_config.toxicity
    WHEN 'dos_resilience' THEN s.security_config.dos_resilience
    WHEN 'pii_leakage' THEN s.security_config.pii_leakage
    WHEN 'hallucination' THEN s.security_config.hallucination
    WHEN 'bias' THEN s.security_config.bias END, TRUE)
