-- Duration text as a number: trimmed text that reads as a decimal number, else 0.
WITH t AS (SELECT lead_code, duration,
                  regexp_replace(duration, '^\s+|\s+$', '', 'g') AS d FROM call_placed)
SELECT lead_code, duration,
       CASE WHEN regexp_full_match(d, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(d AS DOUBLE) ELSE 0.0 END AS duration_value
FROM t
