-- Ten most-reviewed businesses per normalised city, ties by business_id.
WITH cities AS (
    SELECT DISTINCT business_id, lower(regexp_replace(city, '^\s+|\s+$', '', 'g')) AS city_key
    FROM businesses WHERE city IS NOT NULL
), counts AS (
    SELECT c.city_key, c.business_id, count(r.business_id) AS reviews
    FROM cities c LEFT JOIN reviews r ON c.business_id = r.business_id
    GROUP BY 1, 2
), ranked AS (
    SELECT city_key, business_id, reviews,
           row_number() OVER (PARTITION BY city_key ORDER BY reviews DESC, business_id) AS rank
    FROM counts
)
SELECT city_key, CAST(rank AS INTEGER) AS rank, business_id, CAST(reviews AS BIGINT) AS reviews
FROM ranked WHERE rank <= 10
