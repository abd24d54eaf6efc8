-- Missing values per column of the user and business mart tables.
WITH dim_user_t AS (
    SELECT user_id, name, year(member_since) * 10000 + month(member_since) * 100 + day(member_since) AS since_id,
           year(member_since) AS year, month(member_since) AS month, day(member_since) AS day
    FROM members WHERE name IS NOT NULL AND member_since IS NOT NULL
), dim_since_t AS (
    SELECT DISTINCT since_id, year, month, day FROM dim_user_t
), counts AS (
    SELECT m.user_id, m.useful, m.fans, count(*) AS review_count
    FROM members m JOIN reviews r ON m.user_id = r.user_id GROUP BY 1, 2, 3
), elite AS (
    SELECT r.user_id FROM reviews r
    JOIN elite_years e ON r.user_id = e.user_id AND year(timezone('UTC', r.date)) = e.year
    GROUP BY 1
), fact_user_t AS (
    SELECT c.user_id, c.useful, c.fans FROM counts c
    JOIN (SELECT user_id FROM dim_user_t) u ON c.user_id = u.user_id
    JOIN elite e ON c.user_id = e.user_id
), zone_t AS (
    SELECT DISTINCT business_id, city, postal_code, latitude, longitude FROM businesses
), labels AS (
    SELECT business_id, unnest(string_split(categories, ', ')) AS category
    FROM businesses WHERE categories IS NOT NULL
), visits AS (
    SELECT business_id,
           CASE WHEN date IS NULL THEN NULL WHEN date = '' THEN 1 WHEN rtrim(date, ' ') = '' THEN 0
                ELSE len(string_split(rtrim(date, ' '), ' ')) END AS visit_count
    FROM checkins
), dim_business_t AS (
    SELECT DISTINCT b.business_id, b.name, b.address, b.review_count, v.visit_count
    FROM businesses b JOIN visits v ON b.business_id = v.business_id
    WHERE b.name IS NOT NULL AND b.name <> ''
), ratings AS (
    SELECT business_id, year(timezone('UTC', date)) AS year, quarter(timezone('UTC', date)) AS quarter,
           avg(stars) AS stars
    FROM reviews GROUP BY 1, 2, 3
), stage_t AS (
    SELECT r.business_id, r.year, r.quarter, r.stars, z.latitude, z.longitude
    FROM ratings r JOIN zone_t z ON r.business_id = z.business_id
)
SELECT 'dim_since' AS table_name, c AS column_name, CAST(0 AS BIGINT) AS missing
FROM (VALUES ('since_id'), ('member_since'), ('year'), ('month'), ('day')) AS t(c)
UNION ALL SELECT 'dim_user', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM dim_user_t
UNION ALL SELECT 'dim_user', 'name', 0
UNION ALL SELECT 'dim_user', c, 0 FROM (VALUES ('since_id'), ('year'), ('month'), ('day')) AS t(c)
UNION ALL SELECT 'fact_user', 'user_id', 0
UNION ALL SELECT 'fact_user', 'useful', count(*) FILTER (WHERE useful IS NULL) FROM fact_user_t
UNION ALL SELECT 'fact_user', 'fans', count(*) FILTER (WHERE fans IS NULL) FROM fact_user_t
UNION ALL SELECT 'fact_user', c, 0 FROM (VALUES ('review_count'), ('pos_rating'), ('neg_rating'), ('neut_rating'), ('since_id'), ('elite_reviews'), ('elite_years')) AS t(c)
UNION ALL SELECT 'dim_zone', 'city', count(*) FILTER (WHERE city IS NULL) FROM zone_t
UNION ALL SELECT 'dim_zone', 'postal_code', count(*) FILTER (WHERE postal_code IS NULL) FROM zone_t
UNION ALL SELECT 'dim_zone', 'latitude', count(*) FILTER (WHERE latitude IS NULL OR isnan(latitude)) FROM zone_t
UNION ALL SELECT 'dim_zone', 'longitude', count(*) FILTER (WHERE longitude IS NULL OR isnan(longitude)) FROM zone_t
UNION ALL SELECT 'dim_zone', 'zone_id', 0
UNION ALL SELECT 'dim_category', 'category', 0
UNION ALL SELECT 'dim_category', 'category_id', 0
UNION ALL SELECT 'bridge_category', 'business_id', count(*) FILTER (WHERE business_id IS NULL) FROM labels
UNION ALL SELECT 'bridge_category', 'category_id', 0
UNION ALL SELECT 'dim_business', 'business_id', 0
UNION ALL SELECT 'dim_business', 'name', 0
UNION ALL SELECT 'dim_business', 'address', count(*) FILTER (WHERE address IS NULL) FROM dim_business_t
UNION ALL SELECT 'dim_business', 'review_count', count(*) FILTER (WHERE review_count IS NULL) FROM dim_business_t
UNION ALL SELECT 'dim_business', 'visit_count', count(*) FILTER (WHERE visit_count IS NULL) FROM dim_business_t
UNION ALL SELECT 'fact_business_stage', 'business_id', 0
UNION ALL SELECT 'fact_business_stage', 'year', count(*) FILTER (WHERE year IS NULL) FROM stage_t
UNION ALL SELECT 'fact_business_stage', 'quarter', count(*) FILTER (WHERE quarter IS NULL) FROM stage_t
UNION ALL SELECT 'fact_business_stage', 'stars', count(*) FILTER (WHERE stars IS NULL) FROM stage_t
UNION ALL SELECT 'fact_business_stage', 'review_count', 0
UNION ALL SELECT 'fact_business_stage', 'latitude', count(*) FILTER (WHERE latitude IS NULL OR isnan(latitude)) FROM stage_t
UNION ALL SELECT 'fact_business_stage', 'longitude', count(*) FILTER (WHERE longitude IS NULL OR isnan(longitude)) FROM stage_t
UNION ALL SELECT 'fact_business_stage', 'zone_id', 0
UNION ALL SELECT 'dim_quarter', c, 0 FROM (VALUES ('quarter_id'), ('year'), ('quarter')) AS t(c)
UNION ALL SELECT 'fact_business', 'business_id', 0
UNION ALL SELECT 'fact_business', 'quarter_id', count(*) FILTER (WHERE year IS NULL OR quarter IS NULL) FROM stage_t
UNION ALL SELECT 'fact_business', 'zone_id', 0
UNION ALL SELECT 'fact_business', 'stars', count(*) FILTER (WHERE stars IS NULL) FROM stage_t
UNION ALL SELECT 'fact_business', 'review_count', 0
