WITH f AS (
  SELECT line_id, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM point_lines
), t AS (
  SELECT line_id AS id, trim(f[1], ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS a, trim(f[2], ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS b
  FROM f WHERE len(f) = 2
), points AS (
  SELECT id, CAST(a AS DOUBLE) AS latitude, CAST(b AS DOUBLE) AS longitude FROM t
  WHERE regexp_full_match(a, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND regexp_full_match(b, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
), seeds AS (
  SELECT CAST(row_number() OVER (ORDER BY md5('42:' || id), id) - 1 AS INTEGER) AS cluster, id, latitude, longitude
  FROM points ORDER BY md5('42:' || id), id LIMIT 10
), d AS (
  SELECT p.id, s.cluster, (p.latitude - s.latitude) * (p.latitude - s.latitude)
         + (p.longitude - s.longitude) * (p.longitude - s.longitude) AS distance
  FROM points p, seeds s
), r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY distance, cluster) AS rn FROM d)
SELECT id, cluster, distance FROM r WHERE rn = 1
