-- Code-point-ordered codes from one vocabulary; null gets the vocabulary size.
WITH ex AS (
  SELECT id, 'train' AS split, lead_code, suggested_action, TARGET FROM train_actions
  UNION ALL
  SELECT id, 'test', lead_code, suggested_action, NULL::DOUBLE FROM test_actions),
static AS (
  SELECT ex.id, ex.split, ex.lead_code, ex.suggested_action, ex.TARGET, m.total_due,
         CASE WHEN m.total_due > -1 THEN ln(1 + m.total_due) END AS log_total_due,
         CASE WHEN m.dpd_bucket IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE m.dpd_bucket END AS dpd_bucket,
         CASE WHEN m.state IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE m.state END AS state
  FROM ex LEFT JOIN lead_meta m ON ex.lead_code = m.lead_code),
vocab AS (
  SELECT DISTINCT 'suggested_action' AS c, suggested_action AS v FROM static WHERE suggested_action IS NOT NULL
  UNION SELECT DISTINCT 'dpd_bucket', dpd_bucket FROM static WHERE dpd_bucket IS NOT NULL
  UNION SELECT DISTINCT 'state', state FROM static WHERE state IS NOT NULL),
codes AS (SELECT c, v, (row_number() OVER (PARTITION BY c ORDER BY v) - 1)::INTEGER AS code FROM vocab),
sizes AS (SELECT c, count(*)::INTEGER AS k FROM vocab GROUP BY c)
SELECT s.id,
       COALESCE((SELECT code FROM codes WHERE c = 'suggested_action' AND v = s.suggested_action),
                (SELECT k FROM sizes WHERE c = 'suggested_action'), 0) AS suggested_action_code,
       COALESCE((SELECT code FROM codes WHERE c = 'dpd_bucket' AND v = s.dpd_bucket),
                (SELECT k FROM sizes WHERE c = 'dpd_bucket'), 0) AS dpd_bucket_code,
       COALESCE((SELECT code FROM codes WHERE c = 'state' AND v = s.state),
                (SELECT k FROM sizes WHERE c = 'state'), 0) AS state_code
FROM static s
