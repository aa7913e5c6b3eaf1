-- Ids linked (transitively) by a shared trimmed phone or trimmed, lower-cased website, groups of two or more.
WITH RECURSIVE k AS (
  SELECT DISTINCT id, key FROM (
    SELECT id, 'phone:' || regexp_replace(phone, '^[\s\x{85}\x{0B}\p{Z}]+|[\s\x{85}\x{0B}\p{Z}]+$', '', 'g') AS key
    FROM bronze_records
    UNION ALL
    SELECT id, 'web:' || lower(regexp_replace(website_url, '^[\s\x{85}\x{0B}\p{Z}]+|[\s\x{85}\x{0B}\p{Z}]+$', '', 'g'))
    FROM bronze_records)
  WHERE key IS NOT NULL AND key NOT IN ('phone:', 'web:')),
pairs AS (SELECT DISTINCT a.id AS a, b.id AS b FROM k a JOIN k b USING (key)),
reach(a, b) AS (SELECT a, b FROM pairs UNION SELECT r.a, p.b FROM reach r JOIN pairs p ON r.b = p.a)
SELECT a AS id, min(b) AS group_id, count(DISTINCT b) AS group_size
FROM reach GROUP BY a HAVING count(DISTINCT b) >= 2
