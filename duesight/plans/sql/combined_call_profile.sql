-- Both call logs per borrower, absent log as zeros; shared last call and days since it.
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
j AS (SELECT COALESCE(cp.lead_code, cb.lead_code) AS lead_code,
             cp.n AS cp_n, cp.ans AS cp_ans, cp.avg_d AS cp_avg, cp.max_d AS cp_max, cp.last_ AS cp_last,
             cb.n AS cb_n, cb.ans AS cb_ans, cb.avg_d AS cb_avg, cb.max_d AS cb_max, cb.last_ AS cb_last
      FROM cp FULL OUTER JOIN cb ON cp.lead_code = cb.lead_code)
SELECT lead_code,
       COALESCE(cp_n, 0) AS call_placed_total_calls, COALESCE(cp_ans, 0) AS call_placed_answered_calls,
       COALESCE(cp_ans::DOUBLE / cp_n, 0.0) AS call_placed_answer_rate,
       COALESCE(cp_avg, 0.0) AS call_placed_avg_duration, COALESCE(cp_max, 0.0) AS call_placed_max_duration,
       COALESCE(cb_n, 0) AS teleco_total_callbacks, COALESCE(cb_ans, 0) AS teleco_answered_callbacks,
       COALESCE(cb_ans::DOUBLE / cb_n, 0.0) AS teleco_callback_answer_rate,
       COALESCE(cb_avg, 0.0) AS teleco_avg_duration, COALESCE(cb_max, 0.0) AS teleco_max_duration,
       cp_last AS call_placed_last_call_date, cb_last AS teleco_last_callback_date,
       greatest(cp_last, cb_last) AS human_calls_last_interaction_date,
       COALESCE((epoch_us(call_anchor.a) - epoch_us(greatest(cp_last, cb_last))) // 86400000000, 0)
         AS human_calls_days_since_last_interaction
FROM j, call_anchor
