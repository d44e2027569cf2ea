WITH split AS (
  SELECT line_id, string_split_regex(regexp_replace(value, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[ \t\r\n]+') AS toks
  FROM follow_lines
), tokens AS (
  SELECT line_id, unnest(toks) AS token, unnest(generate_series(1, len(toks))) AS token_no FROM split
), fields AS (
  SELECT line_id, token_no, token, string_split(regexp_replace(token, ',+$', ''), ',') AS f
  FROM tokens WHERE token <> ''
), marked AS (
  SELECT line_id, CAST(token_no AS INTEGER) AS token_no, token,
         CASE WHEN len(f) = 2 AND regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS src,
         CASE WHEN len(f) = 2 AND regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS dst
  FROM fields
), edges AS (
  SELECT line_id, token_no, src, dst FROM marked WHERE src IS NOT NULL AND dst IS NOT NULL
), ordered AS (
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
), old AS (SELECT DISTINCT src, dst FROM edges),
decided AS (SELECT src, dst, arg_max(action, {'t': event_time, 'id': event_id}) AS action FROM valid GROUP BY src, dst),
new AS (
  SELECT src, dst FROM old ANTI JOIN (SELECT * FROM decided WHERE action = 'unfollow') USING (src, dst)
  UNION SELECT src, dst FROM decided WHERE action = 'follow'
)
SELECT src, dst, 'removed' AS change FROM (SELECT * FROM old EXCEPT SELECT * FROM new)
UNION ALL SELECT src, dst, 'added' FROM (SELECT * FROM new EXCEPT SELECT * FROM old)
UNION ALL SELECT src, dst, 'kept' FROM (SELECT * FROM new INTERSECT SELECT * FROM old)
