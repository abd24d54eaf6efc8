-- Quarterly ratings with left-closed bins at 2, 3 and 4.
WITH r AS (
    SELECT business_id,
           CAST(year(timezone('UTC', date)) AS INTEGER) AS year,
           CAST(quarter(timezone('UTC', date)) AS INTEGER) AS quarter,
           CAST(avg(stars) AS DOUBLE) AS stars
    FROM reviews GROUP BY 1, 2, 3
)
SELECT business_id, year, quarter, stars,
       CASE WHEN stars IS NULL THEN NULL WHEN stars < 2 THEN 'poor' WHEN stars < 3 THEN 'fair'
            WHEN stars < 4 THEN 'good' ELSE 'excellent' END AS rating_bin
FROM r
