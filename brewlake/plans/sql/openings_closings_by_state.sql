-- Per day and (country, state): ids that appeared (placed on the day) or disappeared (placed on the previous day).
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
added AS (
  SELECT days.d, NULLIF(c.country, '') AS pais, NULLIF(c.state, '') AS estado
  FROM days JOIN dd c ON c.ingest_date = days.d
  WHERE days.p IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dd o WHERE o.ingest_date = days.p AND o.id = c.id)),
removed AS (
  SELECT days.d, NULLIF(o.country, '') AS pais, NULLIF(o.state, '') AS estado
  FROM days JOIN dd o ON o.ingest_date = days.p
  WHERE NOT EXISTS (SELECT 1 FROM dd c WHERE c.ingest_date = days.d AND c.id = o.id)),
u AS (SELECT d, pais, estado, 1 AS a, 0 AS r FROM added UNION ALL SELECT d, pais, estado, 0, 1 FROM removed)
SELECT d AS dt_ingestao, pais, estado, sum(a)::BIGINT AS added, sum(r)::BIGINT AS removed
FROM u GROUP BY 1, 2, 3
