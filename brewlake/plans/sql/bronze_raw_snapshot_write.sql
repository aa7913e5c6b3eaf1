-- Raw JSON Lines round trip: exactly the bronze rows.
SELECT id, name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code,
       country, longitude, latitude, phone, website_url, state, street, ingest_date, landed_at
FROM bronze_records
