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
), i AS (SELECT dst AS user_id, count(*) AS followers, count(DISTINCT src) AS df FROM edges GROUP BY dst),
o AS (SELECT src AS user_id, count(*) AS following FROM edges GROUP BY src)
SELECT a.user_id, a.handle, coalesce(i.followers, 0) AS followers, coalesce(o.following, 0) AS following,
       coalesce(i.df, 0) AS distinct_followers
FROM accounts a LEFT JOIN i ON a.user_id = i.user_id LEFT JOIN o ON a.user_id = o.user_id
