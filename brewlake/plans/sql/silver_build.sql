-- Bronze rows conformed to silver: 14 fields kept, '' read as NULL in the location keys.
SELECT id, name, brewery_type, address_1, address_2, postal_code, longitude, latitude, phone,
       website_url, street, ingest_date AS dt_ingestao, NULLIF(country, '') AS country,
       NULLIF(state, '') AS state, NULLIF(city, '') AS city
FROM bronze_records
