-- Friendship rows paired with member rows of the same user_id.
SELECT f.user_id, f.spark_partition
FROM friendships f JOIN members m ON f.user_id = m.user_id
