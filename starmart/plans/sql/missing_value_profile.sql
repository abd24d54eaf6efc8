-- Null (and, for doubles, NaN) values of every source column.
SELECT 'reviews' AS table_name, 'review_id' AS column_name, CAST(count(*) FILTER (WHERE review_id IS NULL) AS BIGINT) AS missing FROM reviews
UNION ALL
SELECT 'reviews' AS table_name, 'user_id' AS column_name, CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS missing FROM reviews
UNION ALL
SELECT 'reviews' AS table_name, 'business_id' AS column_name, CAST(count(*) FILTER (WHERE business_id IS NULL) AS BIGINT) AS missing FROM reviews
UNION ALL
SELECT 'reviews' AS table_name, 'stars' AS column_name, CAST(count(*) FILTER (WHERE stars IS NULL) AS BIGINT) AS missing FROM reviews
UNION ALL
SELECT 'reviews' AS table_name, 'useful' AS column_name, CAST(count(*) FILTER (WHERE useful IS NULL) AS BIGINT) AS missing FROM reviews
UNION ALL
SELECT 'reviews' AS table_name, 'funny' AS column_name, CAST(count(*) FILTER (WHERE funny IS NULL) AS BIGINT) AS missing FROM reviews
UNION ALL
SELECT 'reviews' AS table_name, 'cool' AS column_name, CAST(count(*) FILTER (WHERE cool IS NULL) AS BIGINT) AS missing FROM reviews
UNION ALL
SELECT 'reviews' AS table_name, 'text' AS column_name, CAST(count(*) FILTER (WHERE text IS NULL) AS BIGINT) AS missing FROM reviews
UNION ALL
SELECT 'reviews' AS table_name, 'date' AS column_name, CAST(count(*) FILTER (WHERE date IS NULL) AS BIGINT) AS missing FROM reviews
UNION ALL
SELECT 'reviews' AS table_name, 'spark_partition' AS column_name, CAST(count(*) FILTER (WHERE spark_partition IS NULL) AS BIGINT) AS missing FROM reviews
UNION ALL
SELECT 'members' AS table_name, 'user_id' AS column_name, CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS missing FROM members
UNION ALL
SELECT 'members' AS table_name, 'name' AS column_name, CAST(count(*) FILTER (WHERE name IS NULL) AS BIGINT) AS missing FROM members
UNION ALL
SELECT 'members' AS table_name, 'member_since' AS column_name, CAST(count(*) FILTER (WHERE member_since IS NULL) AS BIGINT) AS missing FROM members
UNION ALL
SELECT 'members' AS table_name, 'review_count' AS column_name, CAST(count(*) FILTER (WHERE review_count IS NULL) AS BIGINT) AS missing FROM members
UNION ALL
SELECT 'members' AS table_name, 'useful' AS column_name, CAST(count(*) FILTER (WHERE useful IS NULL) AS BIGINT) AS missing FROM members
UNION ALL
SELECT 'members' AS table_name, 'funny' AS column_name, CAST(count(*) FILTER (WHERE funny IS NULL) AS BIGINT) AS missing FROM members
UNION ALL
SELECT 'members' AS table_name, 'cool' AS column_name, CAST(count(*) FILTER (WHERE cool IS NULL) AS BIGINT) AS missing FROM members
UNION ALL
SELECT 'members' AS table_name, 'fans' AS column_name, CAST(count(*) FILTER (WHERE fans IS NULL) AS BIGINT) AS missing FROM members
UNION ALL
SELECT 'members' AS table_name, 'average_stars' AS column_name, CAST(count(*) FILTER (WHERE average_stars IS NULL OR isnan(average_stars)) AS BIGINT) AS missing FROM members
UNION ALL
SELECT 'elite_years' AS table_name, 'user_id' AS column_name, CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS missing FROM elite_years
UNION ALL
SELECT 'elite_years' AS table_name, 'year' AS column_name, CAST(count(*) FILTER (WHERE year IS NULL) AS BIGINT) AS missing FROM elite_years
UNION ALL
SELECT 'friendships' AS table_name, 'user_id' AS column_name, CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS missing FROM friendships
UNION ALL
SELECT 'friendships' AS table_name, 'friend_id' AS column_name, CAST(count(*) FILTER (WHERE friend_id IS NULL) AS BIGINT) AS missing FROM friendships
UNION ALL
SELECT 'friendships' AS table_name, 'spark_partition' AS column_name, CAST(count(*) FILTER (WHERE spark_partition IS NULL) AS BIGINT) AS missing FROM friendships
UNION ALL
SELECT 'businesses' AS table_name, 'business_id' AS column_name, CAST(count(*) FILTER (WHERE business_id IS NULL) AS BIGINT) AS missing FROM businesses
UNION ALL
SELECT 'businesses' AS table_name, 'name' AS column_name, CAST(count(*) FILTER (WHERE name IS NULL) AS BIGINT) AS missing FROM businesses
UNION ALL
SELECT 'businesses' AS table_name, 'address' AS column_name, CAST(count(*) FILTER (WHERE address IS NULL) AS BIGINT) AS missing FROM businesses
UNION ALL
SELECT 'businesses' AS table_name, 'city' AS column_name, CAST(count(*) FILTER (WHERE city IS NULL) AS BIGINT) AS missing FROM businesses
UNION ALL
SELECT 'businesses' AS table_name, 'state' AS column_name, CAST(count(*) FILTER (WHERE state IS NULL) AS BIGINT) AS missing FROM businesses
UNION ALL
SELECT 'businesses' AS table_name, 'postal_code' AS column_name, CAST(count(*) FILTER (WHERE postal_code IS NULL) AS BIGINT) AS missing FROM businesses
UNION ALL
SELECT 'businesses' AS table_name, 'latitude' AS column_name, CAST(count(*) FILTER (WHERE latitude IS NULL OR isnan(latitude)) AS BIGINT) AS missing FROM businesses
UNION ALL
SELECT 'businesses' AS table_name, 'longitude' AS column_name, CAST(count(*) FILTER (WHERE longitude IS NULL OR isnan(longitude)) AS BIGINT) AS missing FROM businesses
UNION ALL
SELECT 'businesses' AS table_name, 'stars' AS column_name, CAST(count(*) FILTER (WHERE stars IS NULL OR isnan(stars)) AS BIGINT) AS missing FROM businesses
UNION ALL
SELECT 'businesses' AS table_name, 'review_count' AS column_name, CAST(count(*) FILTER (WHERE review_count IS NULL) AS BIGINT) AS missing FROM businesses
UNION ALL
SELECT 'businesses' AS table_name, 'is_open' AS column_name, CAST(count(*) FILTER (WHERE is_open IS NULL) AS BIGINT) AS missing FROM businesses
UNION ALL
SELECT 'businesses' AS table_name, 'categories' AS column_name, CAST(count(*) FILTER (WHERE categories IS NULL) AS BIGINT) AS missing FROM businesses
UNION ALL
SELECT 'businesses' AS table_name, 'hours' AS column_name, CAST(count(*) FILTER (WHERE hours IS NULL) AS BIGINT) AS missing FROM businesses
UNION ALL
SELECT 'checkins' AS table_name, 'business_id' AS column_name, CAST(count(*) FILTER (WHERE business_id IS NULL) AS BIGINT) AS missing FROM checkins
UNION ALL
SELECT 'checkins' AS table_name, 'date' AS column_name, CAST(count(*) FILTER (WHERE date IS NULL) AS BIGINT) AS missing FROM checkins
UNION ALL
SELECT 'tips' AS table_name, 'tip_id' AS column_name, CAST(count(*) FILTER (WHERE tip_id IS NULL) AS BIGINT) AS missing FROM tips
UNION ALL
SELECT 'tips' AS table_name, 'user_id' AS column_name, CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS missing FROM tips
UNION ALL
SELECT 'tips' AS table_name, 'business_id' AS column_name, CAST(count(*) FILTER (WHERE business_id IS NULL) AS BIGINT) AS missing FROM tips
UNION ALL
SELECT 'tips' AS table_name, 'date' AS column_name, CAST(count(*) FILTER (WHERE date IS NULL) AS BIGINT) AS missing FROM tips
UNION ALL
SELECT 'tips' AS table_name, 'text' AS column_name, CAST(count(*) FILTER (WHERE text IS NULL) AS BIGINT) AS missing FROM tips
UNION ALL
SELECT 'tips' AS table_name, 'compliment_count' AS column_name, CAST(count(*) FILTER (WHERE compliment_count IS NULL) AS BIGINT) AS missing FROM tips
UNION ALL
SELECT 'sentiment_lexicon' AS table_name, 'term' AS column_name, CAST(count(*) FILTER (WHERE term IS NULL) AS BIGINT) AS missing FROM sentiment_lexicon
UNION ALL
SELECT 'sentiment_lexicon' AS table_name, 'weight' AS column_name, CAST(count(*) FILTER (WHERE weight IS NULL) AS BIGINT) AS missing FROM sentiment_lexicon
