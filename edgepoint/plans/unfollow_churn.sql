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
), nxt AS (
  SELECT f.src, f.dst, f.event_time,
         (SELECT min(u.event_time) FROM valid u WHERE u.src = f.src AND u.dst = f.dst AND u.action = 'unfollow'
            AND u.event_time > f.event_time) AS nu,
         (SELECT min(g.event_time) FROM valid g WHERE g.src = f.src AND g.dst = f.dst AND g.action = 'follow'
            AND g.event_time > f.event_time) AS nf
  FROM valid f WHERE f.action = 'follow'
)
SELECT dst, count(*) AS follows,
       count(*) FILTER (WHERE nu IS NOT NULL AND nu <= event_time + INTERVAL 24 HOUR AND (nf IS NULL OR nu <= nf)) AS churned
FROM nxt GROUP BY dst
