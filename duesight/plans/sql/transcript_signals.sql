-- Transcript counts by stated intent and sentiment; only whole-text JSON objects are valid.
WITH v AS (
  SELECT lead_code,
         COALESCE(json_valid(transcript_json) AND ltrim(transcript_json) LIKE '{%', false) AS valid,
         transcript_json AS t FROM teleco_callback WHERE lead_code IS NOT NULL),
w AS (
  SELECT lead_code, valid,
         CASE WHEN valid THEN upper(regexp_replace(json_extract_string(t, '$.intent'), '^\s+|\s+$', '', 'g')) END AS intent,
         CASE WHEN valid THEN upper(regexp_replace(json_extract_string(t, '$.sentiment'), '^\s+|\s+$', '', 'g')) END AS sentiment
  FROM v)
SELECT lead_code, count(*) AS calls, count(*) FILTER (WHERE valid) AS valid_transcripts,
       count(*) FILTER (WHERE intent = 'PROMISE_TO_PAY') AS promise_to_pay,
       count(*) FILTER (WHERE intent = 'ALREADY_PAID') AS already_paid,
       count(*) FILTER (WHERE intent = 'DISPUTE') AS dispute,
       count(*) FILTER (WHERE intent = 'REFUSED') AS refused,
       count(*) FILTER (WHERE intent = 'WRONG_NUMBER') AS wrong_number,
       count(*) FILTER (WHERE sentiment = 'POSITIVE') AS positive_sentiment,
       count(*) FILTER (WHERE sentiment = 'NEGATIVE') AS negative_sentiment
FROM w GROUP BY lead_code
