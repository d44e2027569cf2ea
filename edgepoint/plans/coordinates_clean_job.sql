WITH f AS (
  SELECT line_id, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM incident_lines
), q AS (
  SELECT line_id,
         trim(translate(f[len(f) - 1], '"()', ''), ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS lat,
         trim(translate(f[len(f)], '"()', ''), ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS lon
  FROM f WHERE len(f) >= 2 AND contains(f[len(f)], ')')
)
SELECT line_id, CAST(lat AS DOUBLE) AS latitude, CAST(lon AS DOUBLE) AS longitude FROM q
WHERE regexp_full_match(lat, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND regexp_full_match(lon, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND isfinite(CAST(lat AS DOUBLE)) AND isfinite(CAST(lon AS DOUBLE))
