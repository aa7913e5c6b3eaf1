-- The four gold reports stacked, tagged by report; unused keys are NULL.
WITH s AS (
  SELECT ingest_date AS d, NULLIF(country, '') AS country, NULLIF(state, '') AS state,
         NULLIF(city, '') AS city, brewery_type FROM bronze_records),
t AS (SELECT d, count(*) AS total FROM s GROUP BY d)
SELECT 'gold_by_type' AS report, d AS dt_ingestao, NULL::VARCHAR AS country, NULL::VARCHAR AS state,
       NULL::VARCHAR AS city, brewery_type, count(*) AS qtd_cervejarias,
       (CAST(count(*) AS DOUBLE) / CAST(any_value(t.total) AS DOUBLE)) * 100 AS share_pct
FROM s JOIN t USING (d) GROUP BY d, brewery_type
UNION ALL
SELECT 'gold_by_city', d, country, state, city, NULL, count(*),
       (CAST(count(*) AS DOUBLE) / CAST(any_value(t.total) AS DOUBLE)) * 100
FROM s JOIN t USING (d) GROUP BY d, country, state, city
UNION ALL
SELECT 'gold_by_state', d, country, state, NULL, NULL, count(*),
       (CAST(count(*) AS DOUBLE) / CAST(any_value(t.total) AS DOUBLE)) * 100
FROM s JOIN t USING (d) GROUP BY d, country, state
UNION ALL
SELECT 'gold_by_state_type', d, country, state, NULL, brewery_type, count(*), NULL::DOUBLE
FROM s GROUP BY d, country, state, brewery_type
