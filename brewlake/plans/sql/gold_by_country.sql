-- Rows per day and country, with the percent of the day's rows.
SELECT ingest_date AS dt_ingestao, NULLIF(country, '') AS pais, count(*) AS qtd_cervejarias,
       (CAST(count(*) AS DOUBLE) / CAST(sum(count(*)) OVER (PARTITION BY ingest_date) AS DOUBLE)) * 100
         AS share_pct
FROM bronze_records
GROUP BY 1, 2
