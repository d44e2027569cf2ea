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
), s AS (SELECT DISTINCT src, dst FROM edges WHERE src <> dst), cyc AS (
  SELECT a.src AS x, a.dst AS y, b.dst AS z
  FROM s a JOIN s b ON a.dst = b.src JOIN s c ON b.dst = c.src AND c.dst = a.src
  WHERE a.src < a.dst AND a.src < b.dst
)
SELECT user_id, count(*) AS triangles FROM (SELECT x AS user_id FROM cyc UNION ALL SELECT y FROM cyc UNION ALL SELECT z FROM cyc)
GROUP BY user_id
