-- Per day: rows, rows landed at or after midnight UTC closing the day, largest delay in hours.
WITH b AS (
  SELECT ingest_date,
         epoch_us(landed_at) - epoch_us(CAST(ingest_date + INTERVAL 1 DAY AS TIMESTAMP)) AS delay
  FROM bronze_records)
SELECT ingest_date AS dt_ingestao, count(*) AS rows, count(*) FILTER (WHERE delay >= 0) AS late_rows,
       max(delay) FILTER (WHERE delay >= 0) / 3600000000.0 AS max_delay_hours
FROM b GROUP BY ALL
