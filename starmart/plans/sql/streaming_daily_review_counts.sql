-- Reviews and mean rating per UTC calendar day.
SELECT CAST(timezone('UTC', date) AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS reviews,
       CAST(avg(stars) AS DOUBLE) AS avg_stars
FROM reviews
WHERE date IS NOT NULL
GROUP BY 1
