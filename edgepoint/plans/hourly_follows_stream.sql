WITH ordered AS (
  SELECT *, count(*) OVER (PARTITION BY event_id) AS n,
         row_number() OVER (PARTITION BY event_id ORDER BY arrival_time NULLS FIRST, src NULLS FIRST, dst NULLS FIRST,
                            action NULLS FIRST, event_time NULLS FIRST, client NULLS FIRST) AS rn
  FROM follow_events
), first AS (
  SELECT event_id, src, dst, lower(trim(action, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) AS action,
         event_time, arrival_time AS first_arrival, client, n AS deliveries
  FROM ordered WHERE rn = 1
)
SELECT date_trunc('hour', timezone('UTC', event_time)) AS window_start, dst, count(*) AS follows FROM first
WHERE action = 'follow' AND dst IS NOT NULL AND event_time IS NOT NULL
  AND NOT first_arrival > event_time + INTERVAL 2 HOUR
GROUP BY 1, 2
