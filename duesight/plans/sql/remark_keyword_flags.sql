-- Case-insensitive keyword flags over the borrower's non-null remarks.
SELECT lead_code,
       COALESCE(max(CASE WHEN contains(lower(remarks), 'promise') THEN 1 ELSE 0 END), 0)::INTEGER AS remark_promise,
       COALESCE(max(CASE WHEN contains(lower(remarks), 'paid') THEN 1 ELSE 0 END), 0)::INTEGER AS remark_paid,
       COALESCE(max(CASE WHEN contains(lower(remarks), 'refuse') THEN 1 ELSE 0 END), 0)::INTEGER AS remark_refuse,
       COALESCE(max(CASE WHEN contains(lower(remarks), 'shift') THEN 1 ELSE 0 END), 0)::INTEGER AS remark_shift,
       COALESCE(max(CASE WHEN contains(lower(remarks), 'dispute') THEN 1 ELSE 0 END), 0)::INTEGER AS remark_dispute
FROM field_visits WHERE lead_code IS NOT NULL GROUP BY lead_code
