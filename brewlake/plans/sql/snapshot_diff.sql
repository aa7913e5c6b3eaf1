-- Ids added, removed or changed (set of distinct contents) against the previous day present.
WITH days AS (SELECT ingest_date AS d, lag(ingest_date) OVER (ORDER BY ingest_date) AS p
              FROM (SELECT DISTINCT ingest_date FROM bronze_records)),
c AS (SELECT DISTINCT ingest_date AS d, id,
             (name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code,
              country, longitude, latitude, phone, website_url, state, street) AS content
      FROM bronze_records),
pairs AS (SELECT days.d, x.id FROM days JOIN c x ON x.d = days.d WHERE days.p IS NOT NULL
          UNION SELECT days.d, x.id FROM days JOIN c x ON x.d = days.p),
cmp AS (
  SELECT pairs.d, pairs.id,
         EXISTS (SELECT 1 FROM c WHERE c.d = pairs.d AND c.id = pairs.id) AS on_d,
         EXISTS (SELECT 1 FROM c, days WHERE days.d = pairs.d AND c.d = days.p AND c.id = pairs.id) AS on_p,
         EXISTS (SELECT 1 FROM c a, days WHERE days.d = pairs.d AND a.d = pairs.d AND a.id = pairs.id
                 AND NOT EXISTS (SELECT 1 FROM c b WHERE b.d = days.p AND b.id = pairs.id
                                 AND b.content IS NOT DISTINCT FROM a.content))
      OR EXISTS (SELECT 1 FROM c b, days WHERE days.d = pairs.d AND b.d = days.p AND b.id = pairs.id
                 AND NOT EXISTS (SELECT 1 FROM c a WHERE a.d = pairs.d AND a.id = pairs.id
                                 AND a.content IS NOT DISTINCT FROM b.content)) AS differs
  FROM pairs)
SELECT d AS dt_ingestao, id,
       CASE WHEN on_d AND NOT on_p THEN 'added' WHEN on_p AND NOT on_d THEN 'removed' ELSE 'changed' END AS change
FROM cmp
WHERE NOT (on_d AND on_p AND NOT differs)
