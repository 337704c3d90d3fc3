-- Rows, null keys, null times and exact repeats per contact log.
SELECT 'whatsapp_activity' AS log, count(*) AS rows, count(*) FILTER (WHERE lead_code IS NULL) AS null_keys,
       count(*) FILTER (WHERE sent_at IS NULL) AS null_times,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM whatsapp_activity)) AS repeated_rows
FROM whatsapp_activity
UNION ALL
SELECT 'ai_sms_callback', count(*), count(*) FILTER (WHERE lead_code IS NULL), 0,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ai_sms_callback))
FROM ai_sms_callback
UNION ALL
SELECT 'call_placed', count(*), count(*) FILTER (WHERE lead_code IS NULL),
       count(*) FILTER (WHERE start_time IS NULL),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM call_placed))
FROM call_placed
UNION ALL
SELECT 'teleco_callback', count(*), count(*) FILTER (WHERE lead_code IS NULL),
       count(*) FILTER (WHERE start_time IS NULL),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM teleco_callback))
FROM teleco_callback
UNION ALL
SELECT 'field_visits', count(*), count(*) FILTER (WHERE lead_code IS NULL),
       count(*) FILTER (WHERE visited_at IS NULL),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM field_visits))
FROM field_visits
