-- Per run date, key and JSON type: records of 'ok' pages holding that key with that type.
WITH p AS (
  SELECT run_date, http_status, body,
         CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_type(body) END AS kind
  FROM api_pages),
ok AS (
  SELECT * FROM p
  WHERE http_status BETWEEN 200 AND 299 AND kind = 'ARRAY' AND json_array_length(body) > 0
    AND list_bool_and(list_transform(json_type(body, '$[*]'), lambda t: t = 'OBJECT'))),
e AS (SELECT run_date, json_extract(body, '$[' || t.i || ']') AS e
      FROM ok, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS t(i)),
kv AS (SELECT e.run_date, j.key AS key_name, j.type FROM e, json_each(e.e) AS j)
SELECT run_date, key_name,
       CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                 WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type,
       count(*) AS records
FROM kv GROUP BY 1, 2, 3
