-- Reviewed known businesses, reviews and mean rating per UTC calendar quarter.
SELECT CAST(year(timezone('UTC', date)) AS INTEGER) AS year,
       CAST(quarter(timezone('UTC', date)) AS INTEGER) AS quarter,
       CAST(count(DISTINCT business_id) AS BIGINT) AS businesses,
       CAST(count(*) AS BIGINT) AS reviews,
       CAST(avg(stars) AS DOUBLE) AS avg_stars
FROM reviews
WHERE date IS NOT NULL AND business_id IN (SELECT business_id FROM businesses)
GROUP BY 1, 2
