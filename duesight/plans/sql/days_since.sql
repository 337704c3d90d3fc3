-- Days from the last field visit to the latest visit of all rows.
WITH anchor AS (SELECT max(visited_at) AS t FROM field_visits)
SELECT lead_code, max(visited_at) AS last_visit_time,
       (epoch_us(any_value(anchor.t)) - epoch_us(max(visited_at))) // 86400000000 AS days_since_last_visit
FROM field_visits, anchor WHERE lead_code IS NOT NULL GROUP BY lead_code
