-- One cleaned row per day and id: text trimmed, types in lower case, coordinates as numbers if valid.
WITH best AS (
  SELECT ingest_date AS dt_ingestao, id, name, brewery_type, address_1, address_2, address_3, city,
         state_province, postal_code, country, longitude, latitude, phone, website_url, state, street, landed_at
  FROM bronze_records
  QUALIFY row_number() OVER (
    PARTITION BY ingest_date, id
    ORDER BY landed_at DESC, name DESC NULLS LAST, brewery_type DESC NULLS LAST, address_1 DESC NULLS LAST,
             address_2 DESC NULLS LAST, address_3 DESC NULLS LAST, city DESC NULLS LAST,
             state_province DESC NULLS LAST, postal_code DESC NULLS LAST, country DESC NULLS LAST,
             longitude DESC NULLS LAST, latitude DESC NULLS LAST, phone DESC NULLS LAST,
             website_url DESC NULLS LAST, state DESC NULLS LAST, street DESC NULLS LAST) = 1),
t AS (
  SELECT dt_ingestao, id,
         nullif(regexp_replace(name, '^[\s\x{85}\x{0B}\p{Z}]+|[\s\x{85}\x{0B}\p{Z}]+$', '', 'g'), '') AS name,
         nullif(regexp_replace(brewery_type, '^[\s\x{85}\x{0B}\p{Z}]+|[\s\x{85}\x{0B}\p{Z}]+$', '', 'g'), '') AS brewery_type,
         nullif(regexp_replace(address_1, '^[\s\x{85}\x{0B}\p{Z}]+|[\s\x{85}\x{0B}\p{Z}]+$', '', 'g'), '') AS address_1,
         nullif(regexp_replace(address_2, '^[\s\x{85}\x{0B}\p{Z}]+|[\s\x{85}\x{0B}\p{Z}]+$', '', 'g'), '') AS address_2,
         nullif(regexp_replace(postal_code, '^[\s\x{85}\x{0B}\p{Z}]+|[\s\x{85}\x{0B}\p{Z}]+$', '', 'g'), '') AS postal_code,
         nullif(regexp_replace(phone, '^[\s\x{85}\x{0B}\p{Z}]+|[\s\x{85}\x{0B}\p{Z}]+$', '', 'g'), '') AS phone,
         nullif(regexp_replace(website_url, '^[\s\x{85}\x{0B}\p{Z}]+|[\s\x{85}\x{0B}\p{Z}]+$', '', 'g'), '') AS website_url,
         nullif(regexp_replace(street, '^[\s\x{85}\x{0B}\p{Z}]+|[\s\x{85}\x{0B}\p{Z}]+$', '', 'g'), '') AS street,
         nullif(regexp_replace(country, '^[\s\x{85}\x{0B}\p{Z}]+|[\s\x{85}\x{0B}\p{Z}]+$', '', 'g'), '') AS country,
         nullif(regexp_replace(state, '^[\s\x{85}\x{0B}\p{Z}]+|[\s\x{85}\x{0B}\p{Z}]+$', '', 'g'), '') AS state,
         nullif(regexp_replace(city, '^[\s\x{85}\x{0B}\p{Z}]+|[\s\x{85}\x{0B}\p{Z}]+$', '', 'g'), '') AS city,
         nullif(regexp_replace(longitude, '^[\s\x{85}\x{0B}\p{Z}]+|[\s\x{85}\x{0B}\p{Z}]+$', '', 'g'), '') AS longitude,
         nullif(regexp_replace(latitude, '^[\s\x{85}\x{0B}\p{Z}]+|[\s\x{85}\x{0B}\p{Z}]+$', '', 'g'), '') AS latitude
  FROM best),
n AS (
  SELECT *, CASE WHEN regexp_full_match(longitude, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(longitude AS DOUBLE) END AS lo,
            CASE WHEN regexp_full_match(latitude, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(latitude AS DOUBLE) END AS la
  FROM t),
v AS (SELECT *, coalesce(abs(lo) <= 180 AND abs(la) <= 90 AND NOT (lo = 0 AND la = 0), false) AS valid FROM n)
SELECT dt_ingestao, id, name, lower(brewery_type) AS brewery_type, address_1, address_2, postal_code, phone,
       website_url, street, country, state, city,
       CASE WHEN valid THEN lo END AS longitude, CASE WHEN valid THEN la END AS latitude
FROM v
