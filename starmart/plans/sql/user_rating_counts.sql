-- Member rows paired with their reviews, grouped by (user_id, useful, fans).
SELECT m.user_id, m.useful, m.fans,
       CAST(count(*) AS BIGINT) AS review_count,
       CAST(count(*) FILTER (WHERE r.stars > 3) AS BIGINT) AS pos_rating,
       CAST(count(*) FILTER (WHERE r.stars < 3) AS BIGINT) AS neg_rating,
       CAST(count(*) FILTER (WHERE r.stars = 3) AS BIGINT) AS neut_rating
FROM members m JOIN reviews r ON m.user_id = r.user_id
GROUP BY m.user_id, m.useful, m.fans
