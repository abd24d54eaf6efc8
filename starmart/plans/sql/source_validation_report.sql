-- Rows, distinct rows, distinct and null first-column keys per source.
SELECT 'reviews' AS table_name, CAST((SELECT count(*) FROM reviews) AS BIGINT) AS row_count,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM reviews) AS d) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(DISTINCT review_id) FROM reviews) AS BIGINT) AS distinct_keys,
       CAST((SELECT count(*) FROM reviews WHERE review_id IS NULL) AS BIGINT) AS null_keys
UNION ALL
SELECT 'members' AS table_name, CAST((SELECT count(*) FROM members) AS BIGINT) AS row_count,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM members) AS d) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(DISTINCT user_id) FROM members) AS BIGINT) AS distinct_keys,
       CAST((SELECT count(*) FROM members WHERE user_id IS NULL) AS BIGINT) AS null_keys
UNION ALL
SELECT 'elite_years' AS table_name, CAST((SELECT count(*) FROM elite_years) AS BIGINT) AS row_count,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM elite_years) AS d) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(DISTINCT user_id) FROM elite_years) AS BIGINT) AS distinct_keys,
       CAST((SELECT count(*) FROM elite_years WHERE user_id IS NULL) AS BIGINT) AS null_keys
UNION ALL
SELECT 'friendships' AS table_name, CAST((SELECT count(*) FROM friendships) AS BIGINT) AS row_count,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM friendships) AS d) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(DISTINCT user_id) FROM friendships) AS BIGINT) AS distinct_keys,
       CAST((SELECT count(*) FROM friendships WHERE user_id IS NULL) AS BIGINT) AS null_keys
UNION ALL
SELECT 'businesses' AS table_name, CAST((SELECT count(*) FROM businesses) AS BIGINT) AS row_count,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM businesses) AS d) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(DISTINCT business_id) FROM businesses) AS BIGINT) AS distinct_keys,
       CAST((SELECT count(*) FROM businesses WHERE business_id IS NULL) AS BIGINT) AS null_keys
UNION ALL
SELECT 'checkins' AS table_name, CAST((SELECT count(*) FROM checkins) AS BIGINT) AS row_count,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM checkins) AS d) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(DISTINCT business_id) FROM checkins) AS BIGINT) AS distinct_keys,
       CAST((SELECT count(*) FROM checkins WHERE business_id IS NULL) AS BIGINT) AS null_keys
UNION ALL
SELECT 'tips' AS table_name, CAST((SELECT count(*) FROM tips) AS BIGINT) AS row_count,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM tips) AS d) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(DISTINCT tip_id) FROM tips) AS BIGINT) AS distinct_keys,
       CAST((SELECT count(*) FROM tips WHERE tip_id IS NULL) AS BIGINT) AS null_keys
UNION ALL
SELECT 'sentiment_lexicon' AS table_name, CAST((SELECT count(*) FROM sentiment_lexicon) AS BIGINT) AS row_count,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM sentiment_lexicon) AS d) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(DISTINCT term) FROM sentiment_lexicon) AS BIGINT) AS distinct_keys,
       CAST((SELECT count(*) FROM sentiment_lexicon WHERE term IS NULL) AS BIGINT) AS null_keys
