-- SMS activity per borrower.
SELECT lead_code, count(*) AS ai_sms_total_activities,
       count(*) FILTER (WHERE status = 'DELIVERED') AS ai_sms_delivered_count,
       (count(*) FILTER (WHERE status = 'DELIVERED'))::DOUBLE / count(*) AS ai_sms_delivered_rate
FROM ai_sms_callback WHERE lead_code IS NOT NULL GROUP BY lead_code
