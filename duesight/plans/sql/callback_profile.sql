-- Calls, answered calls, answer rate, mean and max duration and last call per borrower.
WITH v AS (
  SELECT lead_code, start_time, CASE WHEN disposition = 'ANSWERED' THEN 1 ELSE 0 END AS a,
         regexp_replace(duration, '^\s+|\s+$', '', 'g') AS d
  FROM teleco_callback WHERE lead_code IS NOT NULL),
w AS (
  SELECT lead_code, start_time, a,
         CASE WHEN regexp_full_match(d, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(d AS DOUBLE) ELSE 0.0 END AS dv FROM v)
SELECT lead_code, count(*) AS teleco_total_callbacks, sum(a)::BIGINT AS teleco_answered_callbacks, sum(a)::DOUBLE / count(*) AS teleco_callback_answer_rate,
       avg(dv) AS teleco_avg_duration, max(dv) AS teleco_max_duration, max(start_time) AS teleco_last_callback_date
FROM w GROUP BY lead_code
