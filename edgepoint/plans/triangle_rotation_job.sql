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
), k AS (SELECT src, dst FROM edges WHERE src <= 1000 AND dst <= 1000),
p AS (SELECT a.src AS x, a.dst AS y, b.dst AS z FROM k a JOIN k b ON a.dst = b.src WHERE a.src <> b.dst),
keys AS (SELECT x, y, z FROM p UNION ALL SELECT y, z, x FROM p UNION ALL SELECT z, x, y FROM p),
t AS (SELECT x, y, z FROM keys GROUP BY x, y, z HAVING count(*) = 3)
SELECT (SELECT count(*) FROM k) AS edges, (SELECT count(*) FROM p) AS paths, (SELECT count(*) // 3 FROM t) AS triangles
