-- Per ordered pair of fields: the rows without the most frequent dependent value of each determinant value.
WITH numbered AS (
  SELECT row_number() OVER () AS r, * EXCLUDE (ingest_date, landed_at) FROM bronze_records
), fields AS (
  SELECT r, field, value FROM numbered
  UNPIVOT INCLUDE NULLS (value FOR field IN (id, name, brewery_type, address_1, address_2, address_3, city, state_province,
                                             postal_code, country, longitude, latitude, phone, website_url, state, street))
), cells AS (
  SELECT a.field AS determinant, b.field AS dependent, a.value AS x, b.value AS y, count(*) AS n
  FROM fields a JOIN fields b ON a.r = b.r AND a.field <> b.field GROUP BY ALL
), groups AS (
  SELECT determinant, dependent, x, sum(n) AS n, max(n) AS follow FROM cells GROUP BY ALL)
SELECT determinant, dependent, CAST(sum(n) - sum(follow) AS BIGINT) AS exceptions, sum(follow) / sum(n) * 100.0 AS follows_pct
FROM groups GROUP BY ALL
