-- Per day and state: rows per brewery type and their percent of the state's rows.
SELECT ingest_date AS dt_ingestao, NULLIF(country, '') AS pais, NULLIF(state, '') AS estado,
       brewery_type AS tipo_cervejarias, count(*) AS qtd_cervejarias,
       (CAST(count(*) AS DOUBLE) / CAST(sum(count(*)) OVER (
           PARTITION BY ingest_date, NULLIF(country, ''), NULLIF(state, '')) AS DOUBLE)) * 100 AS pct_of_state
FROM bronze_records
GROUP BY 1, 2, 3, 4
