-- Row counts of the user star tables.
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
