-- Per day and non-id field: ids present on the day and the previous day whose chosen value differs.
WITH dd AS (
  SELECT * FROM bronze_records
  QUALIFY row_number() OVER (
    PARTITION BY ingest_date, id
    ORDER BY landed_at DESC, name DESC NULLS LAST, brewery_type DESC NULLS LAST, address_1 DESC NULLS LAST,
             address_2 DESC NULLS LAST, address_3 DESC NULLS LAST, city DESC NULLS LAST,
             state_province DESC NULLS LAST, postal_code DESC NULLS LAST, country DESC NULLS LAST,
             longitude DESC NULLS LAST, latitude DESC NULLS LAST, phone DESC NULLS LAST,
             website_url DESC NULLS LAST, state DESC NULLS LAST, street DESC NULLS LAST) = 1),
days AS (SELECT d, lag(d) OVER (ORDER BY d) AS p FROM (SELECT DISTINCT ingest_date AS d FROM bronze_records)),
pairs AS (
  SELECT days.d, c.id,
         c.name IS DISTINCT FROM o.name AS name, c.brewery_type IS DISTINCT FROM o.brewery_type AS brewery_type,
         c.address_1 IS DISTINCT FROM o.address_1 AS address_1, c.address_2 IS DISTINCT FROM o.address_2 AS address_2,
         c.address_3 IS DISTINCT FROM o.address_3 AS address_3, c.city IS DISTINCT FROM o.city AS city,
         c.state_province IS DISTINCT FROM o.state_province AS state_province,
         c.postal_code IS DISTINCT FROM o.postal_code AS postal_code, c.country IS DISTINCT FROM o.country AS country,
         c.longitude IS DISTINCT FROM o.longitude AS longitude, c.latitude IS DISTINCT FROM o.latitude AS latitude,
         c.phone IS DISTINCT FROM o.phone AS phone, c.website_url IS DISTINCT FROM o.website_url AS website_url,
         c.state IS DISTINCT FROM o.state AS state, c.street IS DISTINCT FROM o.street AS street
  FROM days JOIN dd c ON c.ingest_date = days.d JOIN dd o ON o.ingest_date = days.p AND o.id = c.id),
u AS (UNPIVOT pairs ON name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code,
      country, longitude, latitude, phone, website_url, state, street INTO NAME field VALUE changed)
SELECT d AS dt_ingestao, field, count(*) FILTER (WHERE changed) AS changed_ids
FROM u GROUP BY 1, 2 HAVING count(*) FILTER (WHERE changed) > 0
