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
), s AS (SELECT DISTINCT src, dst FROM edges WHERE src <> dst), m AS (
  SELECT a.src AS x, b.dst AS z, count(*) AS mutuals FROM s a JOIN s b ON a.dst = b.src
  WHERE a.src <> b.dst GROUP BY a.src, b.dst
), c AS (
  SELECT * FROM m WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.src = m.x AND s.dst = m.z)
), r AS (
  SELECT x, z, mutuals, row_number() OVER (PARTITION BY x ORDER BY mutuals DESC, z) AS rn FROM c
)
SELECT x AS user_id, CAST(rn AS INTEGER) AS suggestion_rank, z AS suggested_id, mutuals FROM r WHERE rn <= 10
