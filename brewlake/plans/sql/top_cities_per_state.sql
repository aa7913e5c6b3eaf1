-- Cities ranked by rows within each day and state; ranks 1 to 3, ties kept.
WITH c AS (
  SELECT ingest_date AS dt_ingestao, NULLIF(country, '') AS pais, NULLIF(state, '') AS estado,
         NULLIF(city, '') AS cidades, count(*) AS qtd_cervejarias
  FROM bronze_records GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY dt_ingestao, pais, estado
                                  ORDER BY qtd_cervejarias DESC) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 3
