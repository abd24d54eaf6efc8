-- Per author: reviews, polarity counts and latest review time.
SELECT user_id,
       CAST(count(*) AS BIGINT) AS reviews,
       CAST(count(*) FILTER (WHERE stars > 3) AS BIGINT) AS pos_rating,
       CAST(count(*) FILTER (WHERE stars < 3) AS BIGINT) AS neg_rating,
       CAST(count(*) FILTER (WHERE stars = 3) AS BIGINT) AS neut_rating,
       max(date) AS last_review
FROM reviews
GROUP BY user_id
