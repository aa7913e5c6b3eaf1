-- Verdict per response: first rule that applies; records for 'ok' and 'empty'.
WITH p AS (
  SELECT page_id, fetch_id, run_date, page_no, http_status, body,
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
  FROM p)
SELECT page_id, fetch_id, run_date, page_no, verdict,
       CASE WHEN verdict IN ('ok', 'empty') THEN CAST(json_array_length(body) AS INTEGER) END AS records
FROM v
