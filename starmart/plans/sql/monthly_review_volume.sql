-- Reviews, reviewers, mean rating and five-star share per UTC calendar month.
SELECT CAST(date_trunc('month', timezone('UTC', date)) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS reviews,
       CAST(count(DISTINCT user_id) AS BIGINT) AS reviewers,
       CAST(avg(stars) AS DOUBLE) AS avg_stars,
       CAST(count(*) FILTER (WHERE stars = 5) AS DOUBLE) / count(*) AS five_star_share
FROM reviews
WHERE date IS NOT NULL
GROUP BY 1
