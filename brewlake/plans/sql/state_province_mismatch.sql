-- Rows whose state_province is distinct from state, per day and (country, state, state_province).
SELECT ingest_date AS dt_ingestao, country, state, state_province, count(*) AS rows
FROM bronze_records
WHERE state_province IS DISTINCT FROM state
GROUP BY ALL
