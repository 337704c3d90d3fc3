-- Cost and reach of contacts by month, delinquency bucket and action, with all subtotals.
WITH contacts AS (
  SELECT lead_code, sent_at AS ts, 'WHATSAPP' AS action, status IN ('READ', 'REPLIED') AS hit FROM whatsapp_activity
  UNION ALL SELECT lead_code, start_time, 'BOT_CALL', disposition = 'ANSWERED' FROM teleco_callback
  UNION ALL SELECT lead_code, start_time, 'HUMAN_CALL', disposition = 'ANSWERED' FROM call_placed
  UNION ALL SELECT lead_code, visited_at, 'FIELD_VISIT', outcome = 'MET' FROM field_visits),
described AS (
  SELECT c.lead_code, COALESCE(strftime(ts, '%Y-%m'), '(unknown)') AS month,
         CASE WHEN m.dpd_bucket IS NULL OR m.dpd_bucket IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
              '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
              THEN '(unknown)' ELSE m.dpd_bucket END AS dpd_bucket,
         c.action, COALESCE(hit, FALSE) AS hit, COALESCE(k.cost, 0) AS cost
  FROM contacts c LEFT JOIN lead_meta m ON m.lead_code = c.lead_code LEFT JOIN action_costs k ON k.suggested_action = c.action)
SELECT COALESCE(month, '(all)') AS month, COALESCE(dpd_bucket, '(all)') AS dpd_bucket, COALESCE(action, '(all)') AS action,
       count(*) AS contacts, count(DISTINCT lead_code) AS borrowers, count(*) FILTER (hit) AS reached, sum(cost)::DOUBLE AS spend,
       CASE WHEN count(*) FILTER (hit) > 0 THEN sum(cost)::DOUBLE / count(*) FILTER (hit) END AS cost_per_reached
FROM described GROUP BY CUBE (month, dpd_bucket, action)
