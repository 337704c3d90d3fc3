-- Per call log and borrower; duration text read as a decimal number or 0.
WITH calls AS (
  SELECT 'call_placed' AS channel, lead_code, disposition,
         regexp_replace(duration, '^\s+|\s+$', '', 'g') AS d FROM call_placed
  UNION ALL
  SELECT 'teleco_callback', lead_code, disposition,
         regexp_replace(duration, '^\s+|\s+$', '', 'g') FROM teleco_callback),
v AS (
  SELECT channel, lead_code,
         CASE WHEN disposition = 'ANSWERED' THEN 1 ELSE 0 END AS a,
         CASE WHEN regexp_full_match(d, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(d AS DOUBLE) ELSE 0.0 END AS dv
  FROM calls WHERE lead_code IS NOT NULL)
SELECT channel, lead_code, max(dv) AS max_duration
FROM v GROUP BY channel, lead_code
