-- City names (non-NULL, exact) seen with two or more (country, state) pairs over all days.
WITH b AS (SELECT NULLIF(country, '') AS country, NULLIF(state, '') AS state, NULLIF(city, '') AS city
           FROM bronze_records)
SELECT city, count(DISTINCT (country, state)) AS places, count(*) AS listings
FROM b WHERE city IS NOT NULL
GROUP BY city
HAVING count(DISTINCT (country, state)) >= 2
