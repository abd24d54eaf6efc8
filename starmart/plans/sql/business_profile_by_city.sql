-- Businesses, reviews and mean rating per normalised city (trimmed, lower-cased).
WITH cities AS (
    SELECT DISTINCT business_id, lower(regexp_replace(city, '^\s+|\s+$', '', 'g')) AS city_key
    FROM businesses
)
SELECT c.city_key,
       CAST(count(DISTINCT c.business_id) AS BIGINT) AS businesses,
       CAST(count(r.business_id) AS BIGINT) AS reviews,
       CAST(avg(r.stars) AS DOUBLE) AS avg_stars
FROM cities c LEFT JOIN reviews r ON c.business_id = r.business_id
GROUP BY c.city_key
