-- Train and test examples with the metadata row of equal lead_code.
WITH ex AS (
  SELECT id, 'train' AS split, lead_code, suggested_action, TARGET FROM train_actions
  UNION ALL
  SELECT id, 'test', lead_code, suggested_action, NULL::DOUBLE FROM test_actions)
SELECT ex.id, ex.split, ex.lead_code, ex.suggested_action, ex.TARGET, m.total_due, m.dpd_bucket, m.state
FROM ex LEFT JOIN lead_meta m ON ex.lead_code = m.lead_code
