-- ln(1 + total_due) above -1, else null.
SELECT lead_code, total_due,
       CASE WHEN total_due > -1 THEN ln(1 + total_due) END AS log_total_due
FROM lead_meta
