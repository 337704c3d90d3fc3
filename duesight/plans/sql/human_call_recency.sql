-- Days since the last placed call, against the latest placed-call time of all rows.
WITH anchor AS (SELECT max(start_time) AS t FROM call_placed)
SELECT lead_code, max(start_time) AS human_last_call_time,
       (epoch_us(any_value(anchor.t)) - epoch_us(max(start_time))) // 86400000000 AS human_days_since_last_call
FROM call_placed, anchor WHERE lead_code IS NOT NULL GROUP BY lead_code
