-- Each business's quarterly mean rating with the previous quarter's and the change.
WITH r AS (
    SELECT business_id,
           CAST(year(timezone('UTC', date)) AS INTEGER) AS year,
           CAST(quarter(timezone('UTC', date)) AS INTEGER) AS quarter,
           CAST(avg(stars) AS DOUBLE) AS stars
    FROM reviews WHERE date IS NOT NULL GROUP BY 1, 2, 3
)
SELECT business_id, year, quarter, stars,
       lag(stars) OVER (PARTITION BY business_id ORDER BY year, quarter) AS prev_stars,
       stars - lag(stars) OVER (PARTITION BY business_id ORDER BY year, quarter) AS change
FROM r
