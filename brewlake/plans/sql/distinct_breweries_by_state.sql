-- Per day and state: rows and distinct ids.
SELECT ingest_date AS dt_ingestao, NULLIF(country, '') AS pais, NULLIF(state, '') AS estado,
       count(*) AS listings, count(DISTINCT id) AS breweries
FROM bronze_records
GROUP BY ALL
