-- WhatsApp funnel per borrower; recency against the latest sent_at of all rows.
WITH anchor AS (SELECT max(sent_at) AS a FROM whatsapp_activity),
agg AS (
  SELECT lead_code, count(*) AS total,
         sum(CASE WHEN status IN ('sent', 'DELIVERED', 'READ', 'REPLIED') THEN 1 ELSE 0 END)::BIGINT AS sent,
         sum(CASE WHEN status IN ('DELIVERED', 'READ', 'REPLIED') THEN 1 ELSE 0 END)::BIGINT AS delivered,
         sum(CASE WHEN status IN ('READ', 'REPLIED') THEN 1 ELSE 0 END)::BIGINT AS read_,
         sum(CASE WHEN status = 'REPLIED' THEN 1 ELSE 0 END)::BIGINT AS replied,
         max(sent_at) AS last_
  FROM whatsapp_activity WHERE lead_code IS NOT NULL GROUP BY lead_code)
SELECT lead_code, total AS whatsapp_total_messages, sent AS whatsapp_sent_messages,
       delivered AS whatsapp_delivered_messages, read_ AS whatsapp_read_messages,
       replied AS whatsapp_replied_messages,
       CASE WHEN sent > 0 THEN read_::DOUBLE / sent ELSE 0.0 END AS whatsapp_read_rate,
       CASE WHEN sent > 0 THEN replied::DOUBLE / sent ELSE 0.0 END AS whatsapp_reply_rate,
       last_ AS whatsapp_last_message_date,
       (epoch_us(anchor.a) - epoch_us(last_)) // 86400000000 AS whatsapp_days_since_last_message
FROM agg, anchor
