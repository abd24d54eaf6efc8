-- The ten open businesses that most friends like and the member hasn't reviewed.
WITH f AS (SELECT DISTINCT user_id, friend_id FROM friendships WHERE user_id <> friend_id),
likes AS (SELECT DISTINCT user_id AS friend_id, business_id FROM reviews WHERE stars > 3),
c AS (
    SELECT f.user_id, l.business_id, count(*) AS friends_liking
    FROM f JOIN likes l USING (friend_id)
    WHERE l.business_id IN (SELECT business_id FROM businesses WHERE is_open = 1)
      AND NOT EXISTS (SELECT 1 FROM reviews r WHERE r.user_id = f.user_id AND r.business_id = l.business_id)
    GROUP BY 1, 2
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY friends_liking DESC, business_id) AS rank FROM c)
SELECT user_id, CAST(rank AS INTEGER) AS rank, business_id, CAST(friends_liking AS BIGINT) AS friends_liking
FROM ranked WHERE rank <= 10
