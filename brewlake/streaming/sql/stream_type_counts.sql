-- Final running counts: rows per ingest date and brewery type, late rows included.
SELECT ingest_date AS dt_ingestao, brewery_type AS tipo_cervejarias, count(*) AS qtd_cervejarias
FROM bronze_records
GROUP BY 1, 2
