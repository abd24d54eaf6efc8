-- Each rated business beside the others of its city and category.
WITH rated AS (SELECT business_id, avg(stars) AS avg_stars FROM reviews GROUP BY 1 HAVING count(stars) > 0),
members AS (
    SELECT DISTINCT business_id, lower(regexp_replace(city, '^\s+|\s+$', '', 'g')) AS city_key,
           unnest(string_split(categories, ', ')) AS category
    FROM businesses WHERE city IS NOT NULL AND categories IS NOT NULL
),
m AS (SELECT * FROM members JOIN rated USING (business_id))
SELECT a.business_id, a.city_key, a.category, any_value(a.avg_stars) AS avg_stars,
       CAST(count(b.business_id) AS BIGINT) AS peers, avg(b.avg_stars) AS peer_avg_stars
FROM m a LEFT JOIN m b ON a.city_key = b.city_key AND a.category = b.category AND a.business_id <> b.business_id
GROUP BY a.business_id, a.city_key, a.category
