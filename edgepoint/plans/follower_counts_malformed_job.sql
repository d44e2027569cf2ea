WITH f AS (
  SELECT string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM follow_lines
), k AS (
  SELECT CASE WHEN len(f) = 2 AND regexp_full_match(trim(f[2], ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[0-9]+')
              THEN TRY_CAST(trim(f[2], ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS BIGINT) END AS user_id
  FROM f
)
SELECT user_id, count(*) AS followers FROM k GROUP BY user_id
