-- Every day x every (country, state) ever seen: rows that day (0 if none) and the change.
WITH b AS (SELECT ingest_date, NULLIF(country, '') AS country, NULLIF(state, '') AS state FROM bronze_records),
d AS (SELECT DISTINCT ingest_date FROM b),
k AS (SELECT DISTINCT country, state FROM b),
c AS (SELECT ingest_date, country, state, count(*) AS n FROM b GROUP BY ALL),
g AS (SELECT d.ingest_date, k.country, k.state, coalesce(c.n, 0) AS n
      FROM d CROSS JOIN k LEFT JOIN c
        ON c.ingest_date = d.ingest_date AND c.country IS NOT DISTINCT FROM k.country
       AND c.state IS NOT DISTINCT FROM k.state)
SELECT ingest_date AS dt_ingestao, country AS pais, state AS estado, n AS qtd_cervejarias,
       n - lag(n) OVER (PARTITION BY country, state ORDER BY ingest_date) AS delta
FROM g
