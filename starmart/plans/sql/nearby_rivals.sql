-- Businesses within 1 km of each, and those that share a non-empty category label, by comparing all pairs.
WITH b AS (
    SELECT DISTINCT business_id, latitude AS lat, longitude AS lon, CASE WHEN isnan(stars) THEN NULL ELSE stars END AS stars,
           list_filter(coalesce(string_split(categories, ', '), []), lambda x: x <> '') AS labels
    FROM businesses
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)
),
near AS (
    SELECT x.business_id, y.business_id AS other, y.stars, list_has_any(x.labels, y.labels) AS rival
    FROM b x JOIN b y ON x.business_id <> y.business_id AND 2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians(x.lat - y.lat) / 2), 2)
        + cos(radians(x.lat)) * cos(radians(y.lat)) * pow(sin(radians(x.lon - y.lon) / 2), 2)))) <= 1
)
SELECT b.business_id,
       count(n.other) AS nearby,
       count(n.other) FILTER (WHERE n.rival) AS rivals,
       CAST(avg(n.stars) FILTER (WHERE n.rival) AS DOUBLE) AS rivals_avg_stars
FROM b LEFT JOIN near n ON b.business_id = n.business_id
GROUP BY 1
