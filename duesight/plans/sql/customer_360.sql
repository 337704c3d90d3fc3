-- One engagement feature row per borrower over the four logs.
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
         UNION SELECT lead_code FROM cp UNION SELECT lead_code FROM cb),
overall AS (SELECT greatest((SELECT a FROM wa_anchor), (SELECT a FROM call_anchor)) AS a),
j AS (
  SELECT k.lead_code,
         COALESCE(wa.total, 0) AS wt, COALESCE(wa.sent, 0) AS ws, COALESCE(wa.delivered, 0) AS wd,
         COALESCE(wa.read_, 0) AS wr, COALESCE(wa.replied, 0) AS wp, wa.last_ AS wlast,
         COALESCE(sms.n, 0) AS sn, COALESCE(sms.delivered, 0) AS sd,
         COALESCE(cp.n, 0) AS cpn, COALESCE(cp.ans, 0) AS cpa, COALESCE(cp.avg_d, 0.0) AS cpavg,
         COALESCE(cp.max_d, 0.0) AS cpmax, cp.last_ AS cplast,
         COALESCE(cb.n, 0) AS cbn, COALESCE(cb.ans, 0) AS cba, COALESCE(cb.avg_d, 0.0) AS cbavg,
         COALESCE(cb.max_d, 0.0) AS cbmax, cb.last_ AS cblast
  FROM keys k
  LEFT JOIN wa ON k.lead_code = wa.lead_code
  LEFT JOIN sms ON k.lead_code = sms.lead_code
  LEFT JOIN cp ON k.lead_code = cp.lead_code
  LEFT JOIN cb ON k.lead_code = cb.lead_code)
SELECT lead_code,
       greatest(wlast, cplast, cblast) AS last_interaction_time,
       wt AS whatsapp_total_messages, ws AS whatsapp_sent_messages, wd AS whatsapp_delivered_messages,
       wr AS whatsapp_read_messages, wp AS whatsapp_replied_messages,
       CASE WHEN ws > 0 THEN wr::DOUBLE / ws ELSE 0.0 END AS whatsapp_read_rate,
       CASE WHEN ws > 0 THEN wp::DOUBLE / ws ELSE 0.0 END AS whatsapp_reply_rate,
       COALESCE((epoch_us((SELECT a FROM wa_anchor)) - epoch_us(wlast)) // 86400000000, 0)
         AS whatsapp_days_since_last_message,
       sn AS ai_sms_total_activities, sd AS ai_sms_delivered_count,
       CASE WHEN sn > 0 THEN sd::DOUBLE / sn ELSE 0.0 END AS ai_sms_delivered_rate,
       cpn AS call_placed_total_calls, cpa AS call_placed_answered_calls,
       CASE WHEN cpn > 0 THEN cpa::DOUBLE / cpn ELSE 0.0 END AS call_placed_answer_rate,
       cpavg AS call_placed_avg_duration, cpmax AS call_placed_max_duration,
       cbn AS teleco_total_callbacks, cba AS teleco_answered_callbacks,
       CASE WHEN cbn > 0 THEN cba::DOUBLE / cbn ELSE 0.0 END AS teleco_callback_answer_rate,
       cbavg AS teleco_avg_duration, cbmax AS teleco_max_duration,
       COALESCE((epoch_us((SELECT a FROM call_anchor)) - epoch_us(greatest(cplast, cblast))) // 86400000000, 0)
         AS human_calls_days_since_last_interaction,
       wt + sn + cpn + cbn AS total_interactions,
       ((wt > 0)::INTEGER + (sn > 0)::INTEGER + (cpn + cbn > 0)::INTEGER) AS number_of_active_channels,
       COALESCE((epoch_us((SELECT a FROM overall)) - epoch_us(greatest(wlast, cplast, cblast))) // 86400000000, 0)
         AS days_since_last_interaction
FROM j
