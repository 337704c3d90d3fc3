-- 1 when any SMS row of the borrower is exactly DELIVERED.
SELECT lead_code, max(CASE WHEN status = 'DELIVERED' THEN 1 ELSE 0 END)::INTEGER AS sms_delivered
FROM ai_sms_callback WHERE lead_code IS NOT NULL GROUP BY lead_code
