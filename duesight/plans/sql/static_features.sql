-- Examples with metadata, missing tokens nulled, and ln(1 + total_due) above -1.
WITH ex AS (
  SELECT id, 'train' AS split, lead_code, suggested_action, TARGET FROM train_actions
  UNION ALL
  SELECT id, 'test', lead_code, suggested_action, NULL::DOUBLE FROM test_actions),
static AS (
  SELECT ex.id, ex.split, ex.lead_code, ex.suggested_action, ex.TARGET, m.total_due,
         CASE WHEN m.total_due > -1 THEN ln(1 + m.total_due) END AS log_total_due,
         CASE WHEN m.dpd_bucket IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE m.dpd_bucket END AS dpd_bucket,
         CASE WHEN m.state IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE m.state END AS state
  FROM ex LEFT JOIN lead_meta m ON ex.lead_code = m.lead_code)
SELECT * FROM static
