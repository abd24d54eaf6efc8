-- Businesses, reviews and mean rating per category label (labels split at ', ').
WITH labels AS (
    SELECT DISTINCT business_id, category FROM (
        SELECT business_id, unnest(string_split(categories, ', ')) AS category
        FROM businesses WHERE categories IS NOT NULL) AS x
)
SELECT l.category,
       CAST(count(DISTINCT l.business_id) AS BIGINT) AS businesses,
       CAST(count(r.business_id) AS BIGINT) AS reviews,
       CAST(avg(r.stars) AS DOUBLE) AS avg_stars
FROM labels l LEFT JOIN reviews r ON l.business_id = r.business_id
GROUP BY l.category
