-- One row per day and id: latest landed_at, then the greatest content (fields in order, NULL lowest).
SELECT ingest_date AS dt_ingestao, id, name, brewery_type, address_1, address_2, address_3, city,
       state_province, postal_code, country, longitude, latitude, phone, website_url, state, street, landed_at
FROM bronze_records
QUALIFY row_number() OVER (
  PARTITION BY ingest_date, id
  ORDER BY landed_at DESC, name DESC NULLS LAST, brewery_type DESC NULLS LAST, address_1 DESC NULLS LAST,
           address_2 DESC NULLS LAST, address_3 DESC NULLS LAST, city DESC NULLS LAST,
           state_province DESC NULLS LAST, postal_code DESC NULLS LAST, country DESC NULLS LAST,
           longitude DESC NULLS LAST, latitude DESC NULLS LAST, phone DESC NULLS LAST,
           website_url DESC NULLS LAST, state DESC NULLS LAST, street DESC NULLS LAST) = 1
