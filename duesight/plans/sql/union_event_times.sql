-- Every row of the three timed logs as one timeline.
SELECT 'whatsapp' AS source, lead_code, sent_at AS event_time FROM whatsapp_activity
UNION ALL
SELECT 'call_placed', lead_code, start_time FROM call_placed
UNION ALL
SELECT 'teleco_callback', lead_code, start_time FROM teleco_callback
