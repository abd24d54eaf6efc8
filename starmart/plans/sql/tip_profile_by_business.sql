-- Per business over distinct tips: tips, tippers, compliments, scored tips, mean score, positive share.
WITH t AS (SELECT DISTINCT ON (tip_id) tip_id, user_id, business_id, text, compliment_count FROM tips),
words AS (
    SELECT tip_id, lower(unnest(regexp_extract_all(text, '\p{L}+'))) AS word FROM t WHERE text IS NOT NULL
),
sums AS (
    SELECT w.tip_id, sum(l.weight) AS s
    FROM words w JOIN sentiment_lexicon l ON w.word = lower(l.term)
    GROUP BY 1
),
scored AS (
    SELECT t.*, CASE WHEN t.text IS NULL THEN NULL ELSE coalesce(sums.s, 0) END AS score
    FROM t LEFT JOIN sums ON t.tip_id = sums.tip_id
)
SELECT business_id,
       CAST(count(*) AS BIGINT) AS tips,
       CAST(count(DISTINCT user_id) AS BIGINT) AS tippers,
       CAST(coalesce(sum(compliment_count), 0) AS BIGINT) AS compliments,
       CAST(count(score) AS BIGINT) AS scored_tips,
       CAST(avg(score) AS DOUBLE) AS avg_score,
       CAST(count(*) FILTER (WHERE score > 0) AS DOUBLE) / nullif(count(score), 0) AS positive_share
FROM scored
GROUP BY business_id
