-- The three recency anchors over all rows.
WITH w AS (SELECT max(sent_at) AS a FROM whatsapp_activity),
c AS (SELECT max(t) AS a FROM (SELECT start_time AS t FROM call_placed
                              UNION ALL SELECT start_time FROM teleco_callback))
SELECT w.a AS whatsapp_anchor, c.a AS call_anchor, greatest(w.a, c.a) AS overall_anchor FROM w, c
