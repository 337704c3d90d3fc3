-- Mean non-null position and last visit per borrower.
SELECT lead_code, avg(lat) AS mean_lat, avg(lon) AS mean_lon, max(visited_at) AS last_visit_time
FROM field_visits WHERE lead_code IS NOT NULL GROUP BY lead_code
