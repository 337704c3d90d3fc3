-- Voice-bot callbacks per borrower with recency against the latest callback time.
WITH v AS (
  SELECT lead_code, start_time, CASE WHEN disposition = 'ANSWERED' THEN 1 ELSE 0 END AS a,
         regexp_replace(duration, '^\s+|\s+$', '', 'g') AS d FROM teleco_callback),
w AS (
  SELECT lead_code, start_time, a,
         CASE WHEN regexp_full_match(d, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(d AS DOUBLE) ELSE 0.0 END AS dv FROM v),
anchor AS (SELECT max(start_time) AS t FROM teleco_callback)
SELECT lead_code, count(*) AS bot_total_calls, sum(a)::BIGINT AS bot_answered_calls,
       sum(a)::DOUBLE / count(*) AS bot_answer_rate, avg(dv) AS bot_avg_duration,
       max(dv) AS bot_max_duration, max(start_time) AS bot_last_call_time,
       (epoch_us(any_value(anchor.t)) - epoch_us(max(start_time))) // 86400000000 AS bot_days_since_last_call
FROM w, anchor WHERE lead_code IS NOT NULL GROUP BY lead_code
