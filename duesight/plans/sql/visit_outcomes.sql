-- Visits and exact-outcome counts per borrower.
SELECT lead_code, count(*) AS visits,
       count(*) FILTER (WHERE outcome = 'MET') AS met,
       count(*) FILTER (WHERE outcome = 'DOOR_LOCKED') AS door_locked,
       count(*) FILTER (WHERE outcome = 'SHIFTED') AS shifted
FROM field_visits WHERE lead_code IS NOT NULL GROUP BY lead_code
