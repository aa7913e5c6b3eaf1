-- Every element of every 'ok' page, all 16 source keys and checked_on as text.
WITH p AS (
  SELECT page_id, http_status, body,
         CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_type(body) END AS kind
  FROM api_pages),
ok AS (
  SELECT * FROM p
  WHERE http_status BETWEEN 200 AND 299 AND kind = 'ARRAY' AND json_array_length(body) > 0
    AND list_bool_and(list_transform(json_type(body, '$[*]'), lambda t: t = 'OBJECT'))),
e AS (SELECT page_id, CAST(t.i AS INTEGER) AS item_no, json_extract(body, '$[' || t.i || ']') AS e
      FROM ok, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS t(i))
SELECT page_id, item_no,
       json_extract_string(e, '$.id') AS id, json_extract_string(e, '$.name') AS name,
       json_extract_string(e, '$.brewery_type') AS brewery_type,
       json_extract_string(e, '$.address_1') AS address_1, json_extract_string(e, '$.address_2') AS address_2,
       json_extract_string(e, '$.address_3') AS address_3, json_extract_string(e, '$.city') AS city,
       json_extract_string(e, '$.state_province') AS state_province,
       json_extract_string(e, '$.postal_code') AS postal_code, json_extract_string(e, '$.country') AS country,
       json_extract_string(e, '$.longitude') AS longitude, json_extract_string(e, '$.latitude') AS latitude,
       json_extract_string(e, '$.phone') AS phone, json_extract_string(e, '$.website_url') AS website_url,
       json_extract_string(e, '$.state') AS state, json_extract_string(e, '$.street') AS street,
       json_extract_string(e, '$.checked_on') AS checked_on
FROM e
