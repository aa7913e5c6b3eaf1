-- Versions per id: maximal runs of consecutive table days with equal chosen content.
WITH dd AS (
  SELECT * FROM bronze_records
  QUALIFY row_number() OVER (
    PARTITION BY ingest_date, id
    ORDER BY landed_at DESC, name DESC NULLS LAST, brewery_type DESC NULLS LAST, address_1 DESC NULLS LAST,
             address_2 DESC NULLS LAST, address_3 DESC NULLS LAST, city DESC NULLS LAST,
             state_province DESC NULLS LAST, postal_code DESC NULLS LAST, country DESC NULLS LAST,
             longitude DESC NULLS LAST, latitude DESC NULLS LAST, phone DESC NULLS LAST,
             website_url DESC NULLS LAST, state DESC NULLS LAST, street DESC NULLS LAST) = 1),
days AS (SELECT d, row_number() OVER (ORDER BY d) AS i FROM (SELECT DISTINCT ingest_date AS d FROM bronze_records)),
x AS (
  SELECT dd.*, days.i,
         (name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code, country,
          longitude, latitude, phone, website_url, state, street) AS content
  FROM dd JOIN days ON days.d = dd.ingest_date),
y AS (
  SELECT *, CASE WHEN lag(i) OVER w IS NULL OR lag(i) OVER w <> i - 1
                   OR lag(content) OVER w IS DISTINCT FROM content THEN 1 ELSE 0 END AS s
  FROM x WINDOW w AS (PARTITION BY id ORDER BY i)),
z AS (SELECT *, sum(s) OVER (PARTITION BY id ORDER BY i) AS v FROM y),
g AS (SELECT id, v, min(ingest_date) AS valid_from, max(ingest_date) AS valid_to, any_value(content) AS c
      FROM z GROUP BY id, v)
SELECT id, valid_from, valid_to, v = max(v) OVER (PARTITION BY id) AS is_latest,
       c[1] AS name, c[2] AS brewery_type, c[3] AS address_1, c[4] AS address_2, c[5] AS address_3,
       c[6] AS city, c[7] AS state_province, c[8] AS postal_code, c[9] AS country, c[10] AS longitude,
       c[11] AS latitude, c[12] AS phone, c[13] AS website_url, c[14] AS state, c[15] AS street
FROM g
