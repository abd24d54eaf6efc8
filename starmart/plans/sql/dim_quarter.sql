-- Calendar quarters of reviews of known businesses, keyed year * 10 + quarter.
WITH q AS (
    SELECT CAST(year(timezone('UTC', date)) AS INTEGER) AS year,
           CAST(quarter(timezone('UTC', date)) AS INTEGER) AS quarter
    FROM reviews WHERE business_id IN (SELECT business_id FROM businesses)
)
SELECT DISTINCT CAST(year * 10 + quarter AS BIGINT) AS quarter_id, year, quarter
FROM q WHERE year IS NOT NULL AND quarter IS NOT NULL
