-- Indicator maps carrying the union of the train and test indicator names; same as one vocabulary.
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
  UNION SELECT DISTINCT 'state', state FROM static WHERE state IS NOT NULL)
SELECT s.id, s.split,
       (SELECT map_from_entries(list({'k': v.c || '_' || v.v,
                                      'v': COALESCE(CASE v.c WHEN 'suggested_action' THEN s.suggested_action = v.v
                                                             WHEN 'dpd_bucket' THEN s.dpd_bucket = v.v
                                                             ELSE s.state = v.v END, false)::INTEGER}))
        FROM vocab v) AS indicators
FROM static s
