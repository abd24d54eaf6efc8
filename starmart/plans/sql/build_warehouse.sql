-- Row counts of every warehouse table.
SELECT 'dim_since' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
SELECT DISTINCT
       CAST(year(member_since) * 10000 + month(member_since) * 100 + day(member_since) AS BIGINT) AS since_id,
       member_since,
       CAST(year(member_since) AS INTEGER) AS year,
       CAST(month(member_since) AS INTEGER) AS month,
       CAST(day(member_since) AS INTEGER) AS day
FROM members
WHERE name IS NOT NULL AND member_since IS NOT NULL
) AS t0
UNION ALL
SELECT 'dim_user' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
SELECT user_id, name,
       CAST(year(member_since) * 10000 + month(member_since) * 100 + day(member_since) AS BIGINT) AS since_id,
       CAST(year(member_since) AS INTEGER) AS year,
       CAST(month(member_since) AS INTEGER) AS month,
       CAST(day(member_since) AS INTEGER) AS day
FROM members
WHERE name IS NOT NULL AND member_since IS NOT NULL
) AS t1
UNION ALL
SELECT 'fact_user' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
WITH counts AS (
    SELECT m.user_id, m.useful, m.fans,
           count(*) AS review_count,
           count(*) FILTER (WHERE r.stars > 3) AS pos_rating,
           count(*) FILTER (WHERE r.stars < 3) AS neg_rating,
           count(*) FILTER (WHERE r.stars = 3) AS neut_rating
    FROM members m JOIN reviews r ON m.user_id = r.user_id
    GROUP BY m.user_id, m.useful, m.fans
), users AS (
    SELECT user_id, year(member_since) * 10000 + month(member_since) * 100 + day(member_since) AS since_id
    FROM members WHERE name IS NOT NULL AND member_since IS NOT NULL
), elite AS (
    SELECT r.user_id, count(*) AS elite_reviews, count(DISTINCT e.year) AS elite_years
    FROM reviews r
    JOIN elite_years e ON r.user_id = e.user_id AND year(timezone('UTC', r.date)) = e.year
    GROUP BY r.user_id
)
SELECT c.user_id, c.useful, c.fans,
       CAST(c.review_count AS BIGINT) AS review_count,
       CAST(c.pos_rating AS BIGINT) AS pos_rating,
       CAST(c.neg_rating AS BIGINT) AS neg_rating,
       CAST(c.neut_rating AS BIGINT) AS neut_rating,
       CAST(u.since_id AS BIGINT) AS since_id,
       CAST(e.elite_reviews AS BIGINT) AS elite_reviews,
       CAST(e.elite_years AS BIGINT) AS elite_years
FROM counts c
JOIN users u ON c.user_id = u.user_id
JOIN elite e ON c.user_id = e.user_id
) AS t2
UNION ALL
SELECT 'dim_zone' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
SELECT DISTINCT business_id, city, postal_code, latitude, longitude FROM businesses
) AS t3
UNION ALL
SELECT 'dim_category' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
SELECT DISTINCT unnest(string_split(categories, ', ')) AS category FROM businesses WHERE categories IS NOT NULL
) AS t4
UNION ALL
SELECT 'bridge_category' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
SELECT business_id, unnest(string_split(categories, ', ')) AS category FROM businesses WHERE categories IS NOT NULL
) AS t5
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
) AS t6
UNION ALL
SELECT 'fact_business_stage' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
SELECT r.* FROM (SELECT business_id, year(timezone('UTC', date)) AS y, quarter(timezone('UTC', date)) AS q FROM reviews GROUP BY 1, 2, 3) r JOIN (SELECT DISTINCT business_id, city, postal_code, latitude, longitude FROM businesses) z ON r.business_id = z.business_id
) AS t7
UNION ALL
SELECT 'dim_quarter' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
WITH q AS (
    SELECT CAST(year(timezone('UTC', date)) AS INTEGER) AS year,
           CAST(quarter(timezone('UTC', date)) AS INTEGER) AS quarter
    FROM reviews WHERE business_id IN (SELECT business_id FROM businesses)
)
SELECT DISTINCT CAST(year * 10 + quarter AS BIGINT) AS quarter_id, year, quarter
FROM q WHERE year IS NOT NULL AND quarter IS NOT NULL
) AS t8
UNION ALL
SELECT 'fact_business' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
SELECT r.* FROM (SELECT business_id, year(timezone('UTC', date)) AS y, quarter(timezone('UTC', date)) AS q FROM reviews GROUP BY 1, 2, 3) r JOIN (SELECT DISTINCT business_id, city, postal_code, latitude, longitude FROM businesses) z ON r.business_id = z.business_id
) AS t9
UNION ALL
SELECT 'tip_sentiment_scores' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
SELECT DISTINCT tip_id FROM tips
) AS t10
