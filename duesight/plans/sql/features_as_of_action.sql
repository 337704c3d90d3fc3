-- Engagement features of every example over contacts timed before its action was suggested.
WITH events AS (
  SELECT 'wa' AS src, lead_code, sent_at AS ts, status, 0 AS a, NULL AS d FROM whatsapp_activity
  UNION ALL
  SELECT 'cp', lead_code, start_time, NULL, CASE WHEN disposition = 'ANSWERED' THEN 1 ELSE 0 END,
         regexp_replace(duration, '^\s+|\s+$', '', 'g') FROM call_placed
  UNION ALL
  SELECT 'cb', lead_code, start_time, NULL, CASE WHEN disposition = 'ANSWERED' THEN 1 ELSE 0 END,
         regexp_replace(duration, '^\s+|\s+$', '', 'g') FROM teleco_callback),
valued AS (
  SELECT *, CASE WHEN regexp_full_match(d, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 THEN TRY_CAST(d AS DOUBLE) ELSE 0.0 END AS dv FROM events),
examples AS (
  SELECT a.id, 'train' AS split, a.lead_code, t.suggested_at FROM train_actions a LEFT JOIN train_action_times t ON a.id = t.id
  UNION ALL
  SELECT a.id, 'test', a.lead_code, t.suggested_at FROM test_actions a LEFT JOIN test_action_times t ON a.id = t.id),
j AS (
  SELECT e.id, e.split,
         count(*) AS n,
         count(*) FILTER (src = 'wa') AS wt,
         count(*) FILTER (src = 'wa' AND status IN ('sent', 'DELIVERED', 'READ', 'REPLIED')) AS ws,
         count(*) FILTER (src = 'wa' AND status IN ('DELIVERED', 'READ', 'REPLIED')) AS wd,
         count(*) FILTER (src = 'wa' AND status IN ('READ', 'REPLIED')) AS wr,
         count(*) FILTER (src = 'wa' AND status = 'REPLIED') AS wp,
         max(ts) FILTER (src = 'wa') AS wlast,
         count(*) FILTER (src = 'cp') AS cpn, COALESCE(sum(a) FILTER (src = 'cp'), 0)::BIGINT AS cpa,
         COALESCE(avg(dv) FILTER (src = 'cp'), 0.0) AS cpavg, COALESCE(max(dv) FILTER (src = 'cp'), 0.0) AS cpmax,
         count(*) FILTER (src = 'cb') AS cbn, COALESCE(sum(a) FILTER (src = 'cb'), 0)::BIGINT AS cba,
         COALESCE(avg(dv) FILTER (src = 'cb'), 0.0) AS cbavg, COALESCE(max(dv) FILTER (src = 'cb'), 0.0) AS cbmax,
         max(ts) FILTER (src <> 'wa') AS clast, max(ts) AS last_
  FROM examples e JOIN valued v ON v.lead_code = e.lead_code AND v.ts < e.suggested_at
  GROUP BY e.id, e.split)
SELECT e.id, e.split, e.lead_code, e.suggested_at,
       last_ AS last_interaction_time,
       wt AS whatsapp_total_messages, ws AS whatsapp_sent_messages, wd AS whatsapp_delivered_messages,
       wr AS whatsapp_read_messages, wp AS whatsapp_replied_messages,
       CASE WHEN ws > 0 THEN wr::DOUBLE / ws WHEN n > 0 THEN 0.0 END AS whatsapp_read_rate,
       CASE WHEN ws > 0 THEN wp::DOUBLE / ws WHEN n > 0 THEN 0.0 END AS whatsapp_reply_rate,
       CASE WHEN n > 0 THEN COALESCE((epoch_us(suggested_at) - epoch_us(wlast)) // 86400000000, 0) END AS whatsapp_days_since_last_message,
       cpn AS call_placed_total_calls, cpa AS call_placed_answered_calls,
       CASE WHEN cpn > 0 THEN cpa::DOUBLE / cpn WHEN n > 0 THEN 0.0 END AS call_placed_answer_rate,
       cpavg AS call_placed_avg_duration, cpmax AS call_placed_max_duration,
       cbn AS teleco_total_callbacks, cba AS teleco_answered_callbacks,
       CASE WHEN cbn > 0 THEN cba::DOUBLE / cbn WHEN n > 0 THEN 0.0 END AS teleco_callback_answer_rate,
       cbavg AS teleco_avg_duration, cbmax AS teleco_max_duration,
       CASE WHEN n > 0 THEN COALESCE((epoch_us(suggested_at) - epoch_us(clast)) // 86400000000, 0) END AS human_calls_days_since_last_interaction,
       n AS total_interactions,
       ((wt > 0)::INTEGER + (cpn + cbn > 0)::INTEGER) AS number_of_active_channels,
       (epoch_us(suggested_at) - epoch_us(last_)) // 86400000000 AS days_since_last_interaction
FROM examples e LEFT JOIN j ON j.id = e.id AND j.split = e.split
