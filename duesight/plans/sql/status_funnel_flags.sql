-- Each WhatsApp row with its four cumulative funnel flags (exact matching).
SELECT lead_code, sent_at, status,
       CASE WHEN status IN ('sent', 'DELIVERED', 'READ', 'REPLIED') THEN 1 ELSE 0 END AS is_sent,
       CASE WHEN status IN ('DELIVERED', 'READ', 'REPLIED') THEN 1 ELSE 0 END AS is_delivered,
       CASE WHEN status IN ('READ', 'REPLIED') THEN 1 ELSE 0 END AS is_read,
       CASE WHEN status = 'REPLIED' THEN 1 ELSE 0 END AS is_replied
FROM whatsapp_activity
