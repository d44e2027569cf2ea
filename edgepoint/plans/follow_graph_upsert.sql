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
), decided AS (
  SELECT src, dst, max({'t': event_time, 'id': event_id, 'a': action}) AS d FROM valid GROUP BY src, dst
), graph AS (SELECT src, dst, d.t AS since, d.id AS event_id FROM decided WHERE d.a = 'follow')
SELECT src, dst, since, event_id FROM graph
