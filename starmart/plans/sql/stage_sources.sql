-- Row counts of every source.
SELECT 'members' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM members
UNION ALL
SELECT 'reviews' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM reviews
UNION ALL
SELECT 'elite_years' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM elite_years
UNION ALL
SELECT 'friendships' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM friendships
UNION ALL
SELECT 'businesses' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM businesses
UNION ALL
SELECT 'checkins' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM checkins
UNION ALL
SELECT 'tips' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM tips
UNION ALL
SELECT 'sentiment_lexicon' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM sentiment_lexicon
