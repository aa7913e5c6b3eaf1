-- Per day: bronze rows against silver rows and each report's total, and roll-up mismatches (all zero when consistent).
WITH s AS (SELECT ingest_date AS d, NULLIF(country, '') AS country, NULLIF(state, '') AS state,
                  NULLIF(city, '') AS city, brewery_type FROM bronze_records),
b AS (SELECT d, count(*) AS n FROM s GROUP BY d),
st AS (SELECT d, country, state, count(*) AS n FROM s GROUP BY ALL),
ci AS (SELECT d, country, state, sum(n) AS n FROM (SELECT d, country, state, city, count(*) AS n FROM s GROUP BY ALL) GROUP BY ALL),
sty AS (SELECT d, country, state, sum(n) AS n FROM (SELECT d, country, state, brewery_type, count(*) AS n FROM s GROUP BY ALL) GROUP BY ALL),
ty AS (SELECT d, brewery_type, count(*) AS n FROM s GROUP BY ALL),
tys AS (SELECT d, brewery_type, sum(n) AS n FROM (SELECT d, country, state, brewery_type, count(*) AS n FROM s GROUP BY ALL) GROUP BY ALL),
mm AS (
  SELECT 'city_to_state' AS check_name, coalesce(a.d, x.d) AS d, a.n IS DISTINCT FROM x.n AS bad
  FROM st a FULL JOIN ci x ON a.d = x.d AND a.country IS NOT DISTINCT FROM x.country AND a.state IS NOT DISTINCT FROM x.state
  UNION ALL
  SELECT 'state_type_to_state', coalesce(a.d, x.d), a.n IS DISTINCT FROM x.n
  FROM st a FULL JOIN sty x ON a.d = x.d AND a.country IS NOT DISTINCT FROM x.country AND a.state IS NOT DISTINCT FROM x.state
  UNION ALL
  SELECT 'state_type_to_type', coalesce(a.d, x.d), a.n IS DISTINCT FROM x.n
  FROM ty a FULL JOIN tys x ON a.d = x.d AND a.brewery_type IS NOT DISTINCT FROM x.brewery_type),
checks AS (
  SELECT b.d, c.check_name, b.n AS expected, b.n AS actual
  FROM b, (VALUES ('silver_rows'), ('type_total'), ('city_total'), ('state_total'), ('state_type_total')) c(check_name)
  UNION ALL
  SELECT b.d, c.check_name, 0, coalesce((SELECT count(*) FILTER (WHERE bad) FROM mm WHERE mm.d = b.d AND mm.check_name = c.check_name), 0)
  FROM b, (VALUES ('city_to_state'), ('state_type_to_state'), ('state_type_to_type')) c(check_name))
SELECT d AS dt_ingestao, check_name, CAST(expected AS BIGINT) AS expected, CAST(actual AS BIGINT) AS actual,
       expected = actual AS passed
FROM checks
