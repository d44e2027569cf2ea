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
), per AS (
  SELECT line_id, count(*) AS tokens, count(*) FILTER (WHERE src IS NOT NULL AND dst IS NOT NULL) AS edges
  FROM marked GROUP BY line_id
), c AS (
  SELECT l.line_id, CAST(coalesce(per.tokens, 0) AS INTEGER) AS tokens, CAST(coalesce(per.edges, 0) AS INTEGER) AS edges
  FROM follow_lines l LEFT JOIN per ON l.line_id = per.line_id
)
SELECT line_id, tokens, edges, tokens - edges AS rejected,
       CASE WHEN tokens = 0 THEN 'blank' WHEN tokens = edges THEN 'ok' WHEN edges = 0 THEN 'rejected' ELSE 'partial' END AS status
FROM c
