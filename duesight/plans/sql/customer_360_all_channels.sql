-- Totals, active channels and recency over all five logs.
WITH rows_ AS (
  SELECT 'wa' AS ch, lead_code, sent_at AS t FROM whatsapp_activity
  UNION ALL SELECT 'sms', lead_code, NULL FROM ai_sms_callback
  UNION ALL SELECT 'cp', lead_code, start_time FROM call_placed
  UNION ALL SELECT 'cb', lead_code, start_time FROM teleco_callback
  UNION ALL SELECT 'fv', lead_code, visited_at FROM field_visits),
anchor AS (SELECT max(t) AS a FROM rows_)
SELECT lead_code, count(*) AS total_interactions,
       count(DISTINCT ch)::INTEGER AS number_of_active_channels,
       max(t) AS last_interaction_time,
       COALESCE((epoch_us(any_value(anchor.a)) - epoch_us(max(t))) // 86400000000, 0)
         AS days_since_last_interaction
FROM rows_, anchor WHERE lead_code IS NOT NULL GROUP BY lead_code
