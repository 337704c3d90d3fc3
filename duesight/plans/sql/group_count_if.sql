-- SMS rows with status exactly DELIVERED per borrower.
SELECT lead_code, count(*) FILTER (WHERE status = 'DELIVERED') AS delivered
FROM ai_sms_callback WHERE lead_code IS NOT NULL GROUP BY lead_code
