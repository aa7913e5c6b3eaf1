-- Per day and name: rows and the distinct addresses, sorted with NULL first.
WITH a AS (
  SELECT ingest_date AS dt_ingestao, name, nullif(country, '') AS country, nullif(state, '') AS state,
         nullif(city, '') AS city, address_1, count(*) AS n
  FROM bronze_records GROUP BY ALL)
SELECT dt_ingestao, name, sum(n)::BIGINT AS qtd_cervejarias,
       list({'country': country, 'state': state, 'city': city, 'address_1': address_1}
            ORDER BY country NULLS FIRST, state NULLS FIRST, city NULLS FIRST, address_1 NULLS FIRST) AS addresses
FROM a GROUP BY ALL
