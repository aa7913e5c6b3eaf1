-- Per day: rows by the first coordinate problem (missing, unparsable, out_of_range, zero) or valid.
WITH t AS (
  SELECT ingest_date, longitude, latitude,
         regexp_replace(longitude, '^[\s\x{85}\x{0B}\p{Z}]+|[\s\x{85}\x{0B}\p{Z}]+$', '', 'g') AS lo,
         regexp_replace(latitude, '^[\s\x{85}\x{0B}\p{Z}]+|[\s\x{85}\x{0B}\p{Z}]+$', '', 'g') AS la
  FROM bronze_records),
r AS (
  SELECT ingest_date, CASE
      WHEN longitude IS NULL OR latitude IS NULL OR lo = '' OR la = '' THEN 'missing'
      WHEN NOT regexp_full_match(lo, '[+-]?[0-9]+(\.[0-9]+)?')
        OR NOT regexp_full_match(la, '[+-]?[0-9]+(\.[0-9]+)?') THEN 'unparsable'
      WHEN TRY_CAST(lo AS DECIMAL(38, 18)) IS NULL OR TRY_CAST(la AS DECIMAL(38, 18)) IS NULL
        OR abs(TRY_CAST(la AS DECIMAL(38, 18))) > 90 OR abs(TRY_CAST(lo AS DECIMAL(38, 18))) > 180 THEN 'out_of_range'
      WHEN TRY_CAST(lo AS DECIMAL(38, 18)) = 0 AND TRY_CAST(la AS DECIMAL(38, 18)) = 0 THEN 'zero'
      ELSE 'valid' END AS reason
  FROM t)
SELECT ingest_date AS dt_ingestao, reason, count(*) AS rows FROM r GROUP BY 1, 2
