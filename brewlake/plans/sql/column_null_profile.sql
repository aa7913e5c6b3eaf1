-- Per day and source field: rows, NULLs, blanks (empty after trimming white space) and padded values.
WITH b AS (SELECT ingest_date, id, name, brewery_type, address_1, address_2, address_3, city,
                  state_province, postal_code, country, longitude, latitude, phone, website_url, state, street
           FROM bronze_records),
u AS (
  SELECT * FROM b UNPIVOT INCLUDE NULLS (v FOR field IN (
    id, name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code,
    country, longitude, latitude, phone, website_url, state, street))),
t AS (SELECT ingest_date, field, v,
             regexp_replace(v, '^[\s\x{85}\x{0B}\p{Z}]+|[\s\x{85}\x{0B}\p{Z}]+$', '', 'g') AS tv FROM u)
SELECT ingest_date AS dt_ingestao, field, count(*) AS rows,
       count(*) FILTER (WHERE v IS NULL) AS nulls,
       count(*) FILTER (WHERE v IS NOT NULL AND tv = '') AS blanks,
       count(*) FILTER (WHERE v IS NOT NULL AND tv <> v) AS padded
FROM t GROUP BY 1, 2
