-- Per day and state: rows, rows typed 'closed' after trimming and lower-casing, and their percent.
SELECT ingest_date AS dt_ingestao, NULLIF(country, '') AS pais, NULLIF(state, '') AS estado,
       count(*) AS listings,
       count(*) FILTER (WHERE lower(trim(brewery_type)) = 'closed') AS closed,
       (CAST(count(*) FILTER (WHERE lower(trim(brewery_type)) = 'closed') AS DOUBLE)
        / CAST(count(*) AS DOUBLE)) * 100 AS closed_pct
FROM bronze_records
GROUP BY ALL
