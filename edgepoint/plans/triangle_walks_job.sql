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
), k AS (SELECT src, dst, count(*) AS w FROM edges WHERE src <= 20000 AND dst <= 20000 GROUP BY src, dst),
i AS (SELECT dst AS node, sum(w) AS n FROM k GROUP BY dst), o AS (SELECT src AS node, sum(w) AS n FROM k GROUP BY src)
SELECT (SELECT CAST(sum(i.n * o.n) AS BIGINT) FROM i JOIN o ON i.node = o.node) AS walks,
       (SELECT CAST(coalesce(sum(a.w * b.w * c.w), 0) // 3 AS BIGINT)
        FROM k a JOIN k b ON a.dst = b.src JOIN k c ON b.dst = c.src AND c.dst = a.src) AS triangles
