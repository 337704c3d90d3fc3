-- Latest non-null time per channel and borrower over the timed logs.
WITH rows_ AS (
  SELECT 'whatsapp' AS channel, lead_code, sent_at AS t FROM whatsapp_activity
  UNION ALL SELECT 'call_placed', lead_code, start_time FROM call_placed
  UNION ALL SELECT 'teleco_callback', lead_code, start_time FROM teleco_callback
  UNION ALL SELECT 'field_visit', lead_code, visited_at FROM field_visits)
SELECT channel, lead_code, max(t) AS last_time FROM rows_
WHERE lead_code IS NOT NULL GROUP BY channel, lead_code
