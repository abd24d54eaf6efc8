-- Active reviewers and reviews per sign-up cohort year and UTC review year.
WITH cohort AS (
    SELECT user_id, CAST(year(min(member_since)) AS INTEGER) AS cohort_year
    FROM members WHERE member_since IS NOT NULL GROUP BY 1
)
SELECT c.cohort_year,
       CAST(year(timezone('UTC', r.date)) AS INTEGER) AS review_year,
       CAST(count(DISTINCT r.user_id) AS BIGINT) AS active_users,
       CAST(count(*) AS BIGINT) AS reviews
FROM reviews r JOIN cohort c ON r.user_id = c.user_id
WHERE r.date IS NOT NULL
GROUP BY 1, 2
