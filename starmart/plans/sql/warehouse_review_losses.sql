-- The first reason why each review row misses a fact table, or that it is loaded.
WITH u AS (
    SELECT CASE WHEN user_id NOT IN (SELECT user_id FROM members) THEN 'unknown_user'
                WHEN user_id NOT IN (SELECT user_id FROM members WHERE name IS NOT NULL AND member_since IS NOT NULL) THEN 'not_in_dim_user'
                WHEN user_id NOT IN (SELECT r.user_id FROM reviews r JOIN elite_years e ON r.user_id = e.user_id AND year(r.date) = e.year)
                    THEN 'no_elite_review'
                ELSE 'loaded' END AS outcome
    FROM reviews
),
b AS (SELECT CASE WHEN business_id IN (SELECT business_id FROM businesses) THEN 'loaded' ELSE 'unknown_business' END AS outcome FROM reviews),
every AS (
    SELECT unnest(['unknown_user', 'not_in_dim_user', 'no_elite_review', 'loaded', 'unknown_business', 'loaded']) AS outcome,
           unnest(['fact_user', 'fact_user', 'fact_user', 'fact_user', 'fact_business', 'fact_business']) AS table_name
)
SELECT table_name, outcome,
       CAST(CASE table_name WHEN 'fact_user' THEN (SELECT count(*) FROM u WHERE u.outcome = every.outcome)
                            ELSE (SELECT count(*) FROM b WHERE b.outcome = every.outcome) END AS BIGINT) AS reviews
FROM every
