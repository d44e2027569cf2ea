WITH t AS (
  SELECT line_id, unnest(string_split(value, ' ')) AS token, unnest(generate_series(1, len(string_split(value, ' ')))) AS point_no
  FROM point_lines
), f AS (SELECT line_id, point_no, string_split(token, ',') AS f FROM t)
SELECT line_id, CAST(point_no AS INTEGER) AS point_no, CAST(f[1] AS DOUBLE) AS latitude, CAST(f[2] AS DOUBLE) AS longitude
FROM f WHERE len(f) = 2 AND regexp_full_match(f[1], '[-+]?([0-9]*\.[0-9]+|[0-9]+)')
  AND regexp_full_match(f[2], '[-+]?([0-9]*\.[0-9]+|[0-9]+)')
