-- Non-null references and those matching no member or business.
SELECT 'reviews' AS table_name, 'user_id' AS column_name, CAST(count(user_id) AS BIGINT) AS ref_rows,
       CAST(count(*) FILTER (WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM members m WHERE m.user_id = x.user_id)) AS BIGINT) AS orphan_rows
FROM reviews x
UNION ALL
SELECT 'tips', 'user_id', count(user_id),
       count(*) FILTER (WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM members m WHERE m.user_id = x.user_id))
FROM tips x
UNION ALL
SELECT 'elite_years', 'user_id', count(user_id),
       count(*) FILTER (WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM members m WHERE m.user_id = x.user_id))
FROM elite_years x
UNION ALL
SELECT 'friendships', 'user_id', count(user_id),
       count(*) FILTER (WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM members m WHERE m.user_id = x.user_id))
FROM friendships x
UNION ALL
SELECT 'friendships', 'friend_id', count(friend_id),
       count(*) FILTER (WHERE friend_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM members m WHERE m.user_id = x.friend_id))
FROM friendships x
UNION ALL
SELECT 'reviews', 'business_id', count(business_id),
       count(*) FILTER (WHERE business_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM businesses b WHERE b.business_id = x.business_id))
FROM reviews x
UNION ALL
SELECT 'tips', 'business_id', count(business_id),
       count(*) FILTER (WHERE business_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM businesses b WHERE b.business_id = x.business_id))
FROM tips x
UNION ALL
SELECT 'checkins', 'business_id', count(business_id),
       count(*) FILTER (WHERE business_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM businesses b WHERE b.business_id = x.business_id))
FROM checkins x
