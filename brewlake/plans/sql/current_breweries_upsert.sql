-- Per id: content on its latest date (chosen row of that day), first and last dates, current flag.
WITH dd AS (
  SELECT * FROM bronze_records
  QUALIFY row_number() OVER (
    PARTITION BY ingest_date, id
    ORDER BY landed_at DESC, name DESC NULLS LAST, brewery_type DESC NULLS LAST, address_1 DESC NULLS LAST,
             address_2 DESC NULLS LAST, address_3 DESC NULLS LAST, city DESC NULLS LAST,
             state_province DESC NULLS LAST, postal_code DESC NULLS LAST, country DESC NULLS LAST,
             longitude DESC NULLS LAST, latitude DESC NULLS LAST, phone DESC NULLS LAST,
             website_url DESC NULLS LAST, state DESC NULLS LAST, street DESC NULLS LAST) = 1),
last AS (
  SELECT * FROM dd QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingest_date DESC) = 1),
firsts AS (SELECT id, min(ingest_date) AS first_seen FROM dd GROUP BY id)
SELECT l.id, l.name, l.brewery_type, l.address_1, l.address_2, l.address_3, l.city, l.state_province,
       l.postal_code, l.country, l.longitude, l.latitude, l.phone, l.website_url, l.state, l.street,
       f.first_seen, l.ingest_date AS last_seen,
       l.ingest_date = (SELECT max(ingest_date) FROM bronze_records) AS is_current
FROM last l JOIN firsts f USING (id)
