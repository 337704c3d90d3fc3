-- Rows per channel and borrower over the five logs.
WITH rows_ AS (
  SELECT 'whatsapp' AS channel, lead_code FROM whatsapp_activity
  UNION ALL SELECT 'sms', lead_code FROM ai_sms_callback
  UNION ALL SELECT 'call_placed', lead_code FROM call_placed
  UNION ALL SELECT 'teleco_callback', lead_code FROM teleco_callback
  UNION ALL SELECT 'field_visit', lead_code FROM field_visits)
SELECT channel, lead_code, count(*) AS rows FROM rows_
WHERE lead_code IS NOT NULL GROUP BY channel, lead_code
