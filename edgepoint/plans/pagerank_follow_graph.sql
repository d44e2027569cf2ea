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
), nodes AS (SELECT src AS node_id FROM edges UNION SELECT dst FROM edges),
n AS (SELECT count(*) AS n FROM nodes),
outd AS (SELECT src, count(*) AS od FROM edges GROUP BY src),
r0 AS (SELECT node_id, 1.0 / (SELECT n FROM n) AS rank FROM nodes),
d0 AS (SELECT coalesce(sum(rank), 0) AS d FROM r0 WHERE node_id NOT IN (SELECT src FROM outd)),
c1 AS (SELECT e.dst AS node_id, sum(r0.rank / outd.od) AS c FROM edges e JOIN r0 ON e.src = r0.node_id
       JOIN outd ON e.src = outd.src GROUP BY e.dst),
r1 AS (SELECT nodes.node_id, 0.15 / (SELECT n FROM n) + 0.85 * (coalesce(c1.c, 0) + (SELECT d FROM d0) / (SELECT n FROM n)) AS rank
       FROM nodes LEFT JOIN c1 ON nodes.node_id = c1.node_id),
d1 AS (SELECT coalesce(sum(rank), 0) AS d FROM r1 WHERE node_id NOT IN (SELECT src FROM outd)),
c2 AS (SELECT e.dst AS node_id, sum(r1.rank / outd.od) AS c FROM edges e JOIN r1 ON e.src = r1.node_id
       JOIN outd ON e.src = outd.src GROUP BY e.dst)
SELECT nodes.node_id, 0.15 / (SELECT n FROM n) + 0.85 * (coalesce(c2.c, 0) + (SELECT d FROM d1) / (SELECT n FROM n)) AS rank
FROM nodes LEFT JOIN c2 ON nodes.node_id = c2.node_id
