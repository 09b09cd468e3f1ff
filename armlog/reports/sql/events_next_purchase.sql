WITH signups AS (
    SELECT *, row_number() OVER () AS copy FROM events WHERE event_type = 'signup'
)
SELECT s.event_id, s.user_id, s.ts, p.event_id AS purchase_id, p.ts AS purchase_ts,
       p.value AS purchase_value
FROM signups s LEFT JOIN (SELECT * FROM events WHERE event_type = 'purchase') p
  ON p.user_id = s.user_id AND p.ts > s.ts AND p.ts <= s.ts + INTERVAL 48 HOUR
QUALIFY row_number() OVER (PARTITION BY s.copy ORDER BY p.ts, p.event_id, p.value NULLS LAST) = 1
