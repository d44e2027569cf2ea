WITH ordered AS (
  SELECT *, count(*) OVER (PARTITION BY event_id) AS n,
         row_number() OVER (PARTITION BY event_id ORDER BY arrival_time NULLS FIRST, src NULLS FIRST, dst NULLS FIRST,
                            action NULLS FIRST, event_time NULLS FIRST, client NULLS FIRST) AS rn
  FROM follow_events
), first AS (
  SELECT event_id, src, dst, lower(trim(action, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) AS action,
         event_time, arrival_time AS first_arrival, client, n AS deliveries
  FROM ordered WHERE rn = 1
), valid AS (
  SELECT * FROM first WHERE src IS NOT NULL AND dst IS NOT NULL AND event_time IS NOT NULL
    AND action IN ('follow', 'unfollow')
), days AS (SELECT DISTINCT dst, CAST(event_time AS DATE) AS day FROM valid),
ends AS (
  SELECT d.dst, d.day, v.src, arg_max(v.action, {'t': v.event_time, 'id': v.event_id}) = 'follow' AS now,
         coalesce(arg_max(v.action, {'t': v.event_time, 'id': v.event_id}) FILTER (CAST(v.event_time AS DATE) < d.day) = 'follow', false) AS before
  FROM days d JOIN valid v ON v.dst = d.dst AND CAST(v.event_time AS DATE) <= d.day GROUP BY d.dst, d.day, v.src
)
SELECT day, dst AS user_id, count(*) FILTER (now AND NOT before) AS gained, count(*) FILTER (before AND NOT now) AS lost,
       count(*) FILTER (now) AS followers
FROM ends GROUP BY day, dst
