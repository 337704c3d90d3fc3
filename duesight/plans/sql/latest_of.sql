-- Latest WhatsApp time, latest call time and the later of the two per borrower.
WITH wa AS (SELECT lead_code, max(sent_at) AS t FROM whatsapp_activity
            WHERE lead_code IS NOT NULL GROUP BY lead_code),
ca AS (SELECT lead_code, max(t) AS t FROM (
         SELECT lead_code, start_time AS t FROM call_placed
         UNION ALL SELECT lead_code, start_time FROM teleco_callback)
       WHERE lead_code IS NOT NULL GROUP BY lead_code)
SELECT COALESCE(wa.lead_code, ca.lead_code) AS lead_code, wa.t AS whatsapp_last, ca.t AS call_last,
       greatest(wa.t, ca.t) AS latest
FROM wa FULL OUTER JOIN ca ON wa.lead_code = ca.lead_code
