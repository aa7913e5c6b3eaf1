-- Ids with more than one row on a day: rows and distinct contents.
SELECT ingest_date AS dt_ingestao, id, count(*) AS rows,
       count(DISTINCT (name, brewery_type, address_1, address_2, address_3, city, state_province,
                       postal_code, country, longitude, latitude, phone, website_url, state, street)) AS distinct_contents
FROM bronze_records
GROUP BY ALL
HAVING count(*) > 1
