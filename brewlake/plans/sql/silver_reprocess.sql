-- Landed rows, and the winning attempts' records of run dates without any.
WITH landed AS (
  SELECT id, name, brewery_type, address_1, address_2, postal_code, longitude, latitude, phone, website_url, street,
         CAST(NULL AS VARCHAR) AS checked_on, ingest_date AS dt_ingestao, country, state, city
  FROM bronze_records
), fetched AS (
  SELECT id, name, brewery_type, address_1, address_2, postal_code, longitude, latitude, phone, website_url, street,
         checked_on, run_date AS dt_ingestao, country, state, city
  FROM ({bronze_ingest_pages})
  WHERE run_date NOT IN (SELECT ingest_date FROM bronze_records)
)
SELECT * REPLACE (nullif(country, '') AS country, nullif(state, '') AS state, nullif(city, '') AS city)
FROM (SELECT * FROM landed UNION ALL SELECT * FROM fetched)
