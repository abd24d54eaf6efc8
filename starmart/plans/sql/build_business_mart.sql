-- Row counts of the business snowflake tables.
SELECT 'dim_zone' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
SELECT DISTINCT business_id, city, postal_code, latitude, longitude FROM businesses
) AS t0
UNION ALL
SELECT 'dim_category' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
SELECT DISTINCT unnest(string_split(categories, ', ')) AS category FROM businesses WHERE categories IS NOT NULL
) AS t1
UNION ALL
SELECT 'bridge_category' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
SELECT business_id, unnest(string_split(categories, ', ')) AS category FROM businesses WHERE categories IS NOT NULL
) AS t2
UNION ALL
SELECT 'dim_business' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
WITH v AS (
    SELECT business_id,
           CAST(CASE WHEN date IS NULL THEN NULL
                     WHEN date = '' THEN 1
                     WHEN rtrim(date, ' ') = '' THEN 0
                     ELSE len(string_split(rtrim(date, ' '), ' ')) END AS INTEGER) AS visit_count
    FROM checkins
)
SELECT DISTINCT b.business_id, b.name, b.address, b.review_count, v.visit_count
FROM businesses b JOIN v ON b.business_id = v.business_id
WHERE b.name IS NOT NULL AND b.name <> ''
) AS t3
UNION ALL
SELECT 'fact_business_stage' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
SELECT r.* FROM (SELECT business_id, year(timezone('UTC', date)) AS y, quarter(timezone('UTC', date)) AS q FROM reviews GROUP BY 1, 2, 3) r JOIN (SELECT DISTINCT business_id, city, postal_code, latitude, longitude FROM businesses) z ON r.business_id = z.business_id
) AS t4
UNION ALL
SELECT 'dim_quarter' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
WITH q AS (
    SELECT CAST(year(timezone('UTC', date)) AS INTEGER) AS year,
           CAST(quarter(timezone('UTC', date)) AS INTEGER) AS quarter
    FROM reviews WHERE business_id IN (SELECT business_id FROM businesses)
)
SELECT DISTINCT CAST(year * 10 + quarter AS BIGINT) AS quarter_id, year, quarter
FROM q WHERE year IS NOT NULL AND quarter IS NOT NULL
) AS t5
UNION ALL
SELECT 'fact_business' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
SELECT r.* FROM (SELECT business_id, year(timezone('UTC', date)) AS y, quarter(timezone('UTC', date)) AS q FROM reviews GROUP BY 1, 2, 3) r JOIN (SELECT DISTINCT business_id, city, postal_code, latitude, longitude FROM businesses) z ON r.business_id = z.business_id
) AS t6
