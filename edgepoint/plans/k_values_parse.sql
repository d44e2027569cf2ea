SELECT DISTINCT CAST(trim(value, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS INTEGER) AS k FROM k_lines
WHERE regexp_full_match(trim(value, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[0-9]+')
  AND TRY_CAST(trim(value, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS BIGINT) BETWEEN 1 AND 2147483647
