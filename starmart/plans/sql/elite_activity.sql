-- Review rows paired with elite rows of the same user and UTC review year.
SELECT r.user_id,
       CAST(count(*) AS BIGINT) AS elite_reviews,
       CAST(count(DISTINCT e.year) AS BIGINT) AS elite_years
FROM reviews r
JOIN elite_years e ON r.user_id = e.user_id AND year(timezone('UTC', r.date)) = e.year
GROUP BY r.user_id
