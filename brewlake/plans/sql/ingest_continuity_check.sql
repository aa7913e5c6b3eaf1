-- Last landed bronze day against the first day ingested from the pages: ids added, removed, changed (14 fields, coordinates excluded) or the same.
WITH p AS (
  SELECT page_id, fetch_id, run_date, page_no, fetched_at, http_status, body,
         CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_type(body) END AS kind
  FROM api_pages),
v AS (
  SELECT *, CASE
      WHEN http_status IS NULL THEN 'no_response'
      WHEN http_status < 200 OR http_status > 299 THEN 'http_error'
      WHEN kind IS NULL THEN 'malformed'
      WHEN kind <> 'ARRAY' THEN 'not_array'
      WHEN json_array_length(body) = 0 THEN 'empty'
      WHEN list_bool_and(list_transform(json_type(body, '$[*]'), lambda t: t = 'OBJECT')) THEN 'ok'
      ELSE 'not_array' END AS verdict
  FROM p),
good AS (SELECT *, CAST(json_array_length(body) AS BIGINT) AS n FROM v WHERE verdict IN ('ok', 'empty')),
chosen AS (
  SELECT * FROM good
  QUALIFY row_number() OVER (PARTITION BY fetch_id, page_no ORDER BY fetched_at DESC, page_id DESC) = 1),
elems AS (
  SELECT c.fetch_id, c.run_date, c.page_id, c.page_no, CAST(t.i AS INTEGER) AS item_no,
         json_extract(c.body, '$[' || t.i || ']') AS e
  FROM chosen c, unnest(range(c.n)) AS t(i)),
present AS (
  SELECT fetch_id, count(DISTINCT k) AS keys_present
  FROM (SELECT fetch_id, unnest(json_keys(e)) AS k FROM elems)
  WHERE k IN ('id', 'name', 'brewery_type', 'address_1', 'address_2', 'address_3', 'city',
              'state_province', 'postal_code', 'country', 'longitude', 'latitude', 'phone',
              'website_url', 'state', 'street')
  GROUP BY fetch_id),
per_attempt AS (
  SELECT r.fetch_id, count(DISTINCT c.page_no) FILTER (WHERE c.page_no BETWEEN 1 AND r.pages_requested) AS in_range,
         count(c.page_no) AS good_pages, CAST(coalesce(sum(c.n), 0) AS BIGINT) AS records
  FROM fetch_runs r LEFT JOIN chosen c USING (fetch_id)
  GROUP BY r.fetch_id),
status AS (
  SELECT r.*, a.good_pages, a.records, a.in_range = r.pages_requested AS complete,
         a.in_range = r.pages_requested AND a.records > 0 AND coalesce(k.keys_present, 0) = 16 AS usable
  FROM fetch_runs r JOIN per_attempt a USING (fetch_id) LEFT JOIN present k USING (fetch_id)),
win AS (
  SELECT * FROM status WHERE usable
  QUALIFY row_number() OVER (PARTITION BY endpoint, run_date ORDER BY attempt, fetch_id) = 1)
, first_day AS (SELECT min(run_date) AS d FROM win),
new_rows AS (
  SELECT json_extract_string(e.e, '$.id') AS id,
         (json_extract_string(e.e, '$.name'), json_extract_string(e.e, '$.brewery_type'),
          json_extract_string(e.e, '$.address_1'), json_extract_string(e.e, '$.address_2'),
          json_extract_string(e.e, '$.address_3'), json_extract_string(e.e, '$.city'),
          json_extract_string(e.e, '$.state_province'), json_extract_string(e.e, '$.postal_code'),
          json_extract_string(e.e, '$.country'), json_extract_string(e.e, '$.phone'),
          json_extract_string(e.e, '$.website_url'), json_extract_string(e.e, '$.state'),
          json_extract_string(e.e, '$.street')) AS content
  FROM elems e JOIN win w USING (fetch_id) WHERE w.run_date = (SELECT d FROM first_day)),
old_rows AS (
  SELECT id, (name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code,
              country, phone, website_url, state, street) AS content
  FROM bronze_records WHERE ingest_date = (SELECT max(ingest_date) FROM bronze_records)),
o AS (SELECT DISTINCT id, content FROM old_rows),
n AS (SELECT DISTINCT id, content FROM new_rows),
ids AS (SELECT id FROM o UNION SELECT id FROM n),
cmp AS (
  SELECT ids.id,
         EXISTS (SELECT 1 FROM o WHERE o.id IS NOT DISTINCT FROM ids.id) AS in_o,
         EXISTS (SELECT 1 FROM n WHERE n.id IS NOT DISTINCT FROM ids.id) AS in_n,
         EXISTS (SELECT 1 FROM o WHERE o.id IS NOT DISTINCT FROM ids.id AND NOT EXISTS (
                   SELECT 1 FROM n WHERE n.id IS NOT DISTINCT FROM ids.id AND n.content IS NOT DISTINCT FROM o.content))
      OR EXISTS (SELECT 1 FROM n WHERE n.id IS NOT DISTINCT FROM ids.id AND NOT EXISTS (
                   SELECT 1 FROM o WHERE o.id IS NOT DISTINCT FROM ids.id AND o.content IS NOT DISTINCT FROM n.content)) AS differs
  FROM ids),
c AS (
  SELECT CASE WHEN in_n AND NOT in_o THEN 'added' WHEN in_o AND NOT in_n THEN 'removed'
              WHEN differs THEN 'changed' ELSE 'same' END AS change FROM cmp)
SELECT k.change, count(c.change) AS ids
FROM (VALUES ('added'), ('removed'), ('changed'), ('same')) k(change) LEFT JOIN c USING (change)
GROUP BY k.change
