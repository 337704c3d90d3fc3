-- Each placed call with is_answered = 1 when disposition is exactly ANSWERED.
SELECT lead_code, start_time, disposition,
       CASE WHEN disposition = 'ANSWERED' THEN 1 ELSE 0 END AS is_answered
FROM call_placed
