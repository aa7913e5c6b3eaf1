-- Every day x every type ever seen: rows that day (0 if none) and the change from the previous day.
WITH d AS (SELECT DISTINCT ingest_date FROM bronze_records),
k AS (SELECT DISTINCT brewery_type FROM bronze_records),
c AS (SELECT ingest_date, brewery_type, count(*) AS n FROM bronze_records GROUP BY ALL),
g AS (SELECT d.ingest_date, k.brewery_type, coalesce(c.n, 0) AS n
      FROM d CROSS JOIN k LEFT JOIN c
        ON c.ingest_date = d.ingest_date AND c.brewery_type IS NOT DISTINCT FROM k.brewery_type)
SELECT ingest_date AS dt_ingestao, brewery_type AS tipo_cervejarias, n AS qtd_cervejarias,
       n - lag(n) OVER (PARTITION BY brewery_type ORDER BY ingest_date) AS delta
FROM g
