-- Mean rating and row count per business and UTC calendar quarter.
SELECT business_id,
       CAST(year(timezone('UTC', date)) AS INTEGER) AS year,
       CAST(quarter(timezone('UTC', date)) AS INTEGER) AS quarter,
       CAST(avg(stars) AS DOUBLE) AS stars,
       CAST(count(*) AS BIGINT) AS review_count
FROM reviews
GROUP BY 1, 2, 3
