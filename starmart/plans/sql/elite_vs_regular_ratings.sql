-- Elite-year reviews against all other reviews, per UTC review year.
WITH elite AS (SELECT DISTINCT user_id, year FROM elite_years),
r AS (
    SELECT user_id, stars, CAST(year(timezone('UTC', date)) AS INTEGER) AS review_year
    FROM reviews WHERE date IS NOT NULL
)
SELECT r.review_year,
       e.user_id IS NOT NULL AS is_elite,
       CAST(count(*) AS BIGINT) AS reviews,
       CAST(count(DISTINCT r.user_id) AS BIGINT) AS authors,
       CAST(avg(r.stars) AS DOUBLE) AS avg_stars
FROM r LEFT JOIN elite e ON r.user_id = e.user_id AND r.review_year = e.year
GROUP BY 1, 2
