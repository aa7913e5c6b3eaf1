-- Brute force over the latest day's chosen rows with valid coordinates: nearest other id, haversine km.
WITH dd AS (
  SELECT * FROM bronze_records
  QUALIFY row_number() OVER (
    PARTITION BY ingest_date, id
    ORDER BY landed_at DESC, name DESC NULLS LAST, brewery_type DESC NULLS LAST, address_1 DESC NULLS LAST,
             address_2 DESC NULLS LAST, address_3 DESC NULLS LAST, city DESC NULLS LAST,
             state_province DESC NULLS LAST, postal_code DESC NULLS LAST, country DESC NULLS LAST,
             longitude DESC NULLS LAST, latitude DESC NULLS LAST, phone DESC NULLS LAST,
             website_url DESC NULLS LAST, state DESC NULLS LAST, street DESC NULLS LAST) = 1),
latest AS (SELECT * FROM dd WHERE ingest_date = (SELECT max(ingest_date) FROM bronze_records)),
t AS (
  SELECT id,
         regexp_replace(longitude, '^[\s\x{85}\x{0B}\p{Z}]+|[\s\x{85}\x{0B}\p{Z}]+$', '', 'g') AS lo,
         regexp_replace(latitude, '^[\s\x{85}\x{0B}\p{Z}]+|[\s\x{85}\x{0B}\p{Z}]+$', '', 'g') AS la
  FROM latest),
pts AS (
  SELECT id, CAST(la AS DOUBLE) AS lat, CAST(lo AS DOUBLE) AS lon FROM t
  WHERE lo <> '' AND la <> '' AND regexp_full_match(lo, '[+-]?[0-9]+(\.[0-9]+)?')
    AND regexp_full_match(la, '[+-]?[0-9]+(\.[0-9]+)?')
    AND abs(CAST(la AS DECIMAL(38, 18))) <= 90 AND abs(CAST(lo AS DECIMAL(38, 18))) <= 180
    AND NOT (CAST(la AS DECIMAL(38, 18)) = 0 AND CAST(lo AS DECIMAL(38, 18)) = 0)),
pairs AS (
  SELECT a.id, b.id AS nid,
         2 * 6371.0088 * asin(sqrt(least(1.0,
           pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2)))) AS d
  FROM pts a JOIN pts b ON a.id <> b.id)
SELECT id, nid AS nearest_id, d AS distance_km FROM pairs
QUALIFY row_number() OVER (PARTITION BY id ORDER BY d, nid) = 1
