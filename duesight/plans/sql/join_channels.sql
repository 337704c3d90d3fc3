-- Channel profiles side by side; a log the borrower is absent from leaves its columns null.
WITH calls AS (
  SELECT 'cp' AS src, lead_code, start_time, CASE WHEN disposition = 'ANSWERED' THEN 1 ELSE 0 END AS a,
         regexp_replace(duration, '^\s+|\s+$', '', 'g') AS d FROM call_placed
  UNION ALL
  SELECT 'cb', lead_code, start_time, CASE WHEN disposition = 'ANSWERED' THEN 1 ELSE 0 END,
         regexp_replace(duration, '^\s+|\s+$', '', 'g') FROM teleco_callback),
cv AS (
  SELECT src, lead_code, start_time, a,
         CASE WHEN regexp_full_match(d, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(d AS DOUBLE) ELSE 0.0 END AS dv FROM calls),
cp AS (
  SELECT lead_code, count(*) AS n, sum(a)::BIGINT AS ans, avg(dv) AS avg_d, max(dv) AS max_d,
         max(start_time) AS last_ FROM cv WHERE src = 'cp' AND lead_code IS NOT NULL GROUP BY lead_code),
cb AS (
  SELECT lead_code, count(*) AS n, sum(a)::BIGINT AS ans, avg(dv) AS avg_d, max(dv) AS max_d,
         max(start_time) AS last_ FROM cv WHERE src = 'cb' AND lead_code IS NOT NULL GROUP BY lead_code),
call_anchor AS (SELECT max(start_time) AS a FROM cv),
wa_anchor AS (SELECT max(sent_at) AS a FROM whatsapp_activity),
wa AS (
  SELECT lead_code, count(*) AS total,
         sum(CASE WHEN status IN ('sent', 'DELIVERED', 'READ', 'REPLIED') THEN 1 ELSE 0 END)::BIGINT AS sent,
         sum(CASE WHEN status IN ('DELIVERED', 'READ', 'REPLIED') THEN 1 ELSE 0 END)::BIGINT AS delivered,
         sum(CASE WHEN status IN ('READ', 'REPLIED') THEN 1 ELSE 0 END)::BIGINT AS read_,
         sum(CASE WHEN status = 'REPLIED' THEN 1 ELSE 0 END)::BIGINT AS replied,
         max(sent_at) AS last_
  FROM whatsapp_activity WHERE lead_code IS NOT NULL GROUP BY lead_code),
sms AS (
  SELECT lead_code, count(*) AS n, count(*) FILTER (WHERE status = 'DELIVERED') AS delivered
  FROM ai_sms_callback WHERE lead_code IS NOT NULL GROUP BY lead_code),
keys AS (SELECT lead_code FROM wa UNION SELECT lead_code FROM sms
         UNION SELECT lead_code FROM cp UNION SELECT lead_code FROM cb)
SELECT k.lead_code,
       wa.total AS whatsapp_total_messages, wa.sent AS whatsapp_sent_messages,
       wa.delivered AS whatsapp_delivered_messages, wa.read_ AS whatsapp_read_messages,
       wa.replied AS whatsapp_replied_messages,
       CASE WHEN wa.lead_code IS NULL THEN NULL WHEN wa.sent > 0 THEN wa.read_::DOUBLE / wa.sent ELSE 0.0 END AS whatsapp_read_rate,
       CASE WHEN wa.lead_code IS NULL THEN NULL WHEN wa.sent > 0 THEN wa.replied::DOUBLE / wa.sent ELSE 0.0 END AS whatsapp_reply_rate,
       (epoch_us(wa_anchor.a) - epoch_us(wa.last_)) // 86400000000 AS whatsapp_days_since_last_message,
       wa.last_ AS whatsapp_last_message_date,
       sms.n AS ai_sms_total_activities, sms.delivered AS ai_sms_delivered_count,
       sms.delivered::DOUBLE / sms.n AS ai_sms_delivered_rate,
       cp.n AS call_placed_total_calls, cp.ans AS call_placed_answered_calls,
       cp.ans::DOUBLE / cp.n AS call_placed_answer_rate, cp.avg_d AS call_placed_avg_duration,
       cp.max_d AS call_placed_max_duration,
       cb.n AS teleco_total_callbacks, cb.ans AS teleco_answered_callbacks,
       cb.ans::DOUBLE / cb.n AS teleco_callback_answer_rate, cb.avg_d AS teleco_avg_duration,
       cb.max_d AS teleco_max_duration,
       cp.last_ AS call_placed_last_call_date, cb.last_ AS teleco_last_callback_date
FROM keys k
LEFT JOIN wa ON k.lead_code = wa.lead_code
LEFT JOIN sms ON k.lead_code = sms.lead_code
LEFT JOIN cp ON k.lead_code = cp.lead_code
LEFT JOIN cb ON k.lead_code = cb.lead_code
CROSS JOIN wa_anchor
