-- Per attempt: records of its 'ok' pages (repeats included) and the source keys none of them holds.
WITH p AS (
  SELECT page_id, fetch_id, http_status, body,
         CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_type(body) END AS kind
  FROM api_pages),
ok AS (
  SELECT * FROM p
  WHERE http_status BETWEEN 200 AND 299 AND kind = 'ARRAY' AND json_array_length(body) > 0
    AND list_bool_and(list_transform(json_type(body, '$[*]'), lambda t: t = 'OBJECT'))),
ks AS (SELECT fetch_id, unnest(json_keys(json_extract(body, '$[' || i || ']'))) AS k
       FROM ok, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS t(i)),
req AS (SELECT unnest(['id', 'name', 'brewery_type', 'address_1', 'address_2', 'address_3', 'city',
                       'state_province', 'postal_code', 'country', 'longitude', 'latitude', 'phone',
                       'website_url', 'state', 'street']) AS k),
r AS (SELECT fetch_id, coalesce((SELECT sum(json_array_length(body)) FROM ok WHERE ok.fetch_id = f.fetch_id), 0) AS records
      FROM fetch_runs f),
m AS (SELECT f.fetch_id,
             coalesce(list_sort(list(req.k) FILTER (WHERE NOT EXISTS (
                 SELECT 1 FROM ks WHERE ks.fetch_id = f.fetch_id AND ks.k = req.k))), []) AS missing_keys
      FROM fetch_runs f CROSS JOIN req GROUP BY f.fetch_id)
SELECT r.fetch_id, CAST(r.records AS BIGINT) AS records, m.missing_keys,
       len(m.missing_keys) = 0 AND r.records > 0 AS passed
FROM r JOIN m USING (fetch_id)
