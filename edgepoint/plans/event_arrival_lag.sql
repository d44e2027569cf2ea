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
SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, count(*) AS events, CAST(sum(deliveries) AS BIGINT) AS deliveries,
       count(*) FILTER (WHERE first_arrival > event_time + INTERVAL 2 HOUR) AS late,
       count(*) FILTER (WHERE deliveries > 1) AS redelivered,
       CAST(max(floor(epoch_us(first_arrival) / 1000000.0 - epoch_us(event_time) / 1000000.0)) AS BIGINT) AS max_lag_seconds
FROM first GROUP BY 1
