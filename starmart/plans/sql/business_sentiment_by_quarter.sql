-- Tips, mean lexicon score and positive share per business and UTC quarter.
WITH t AS (SELECT DISTINCT ON (tip_id) tip_id, business_id, date, text FROM tips WHERE text IS NOT NULL),
words AS (
    SELECT tip_id, lower(unnest(regexp_extract_all(text, '\p{L}+'))) AS word FROM t
),
sums AS (
    SELECT w.tip_id, sum(l.weight) AS s
    FROM words w JOIN sentiment_lexicon l ON w.word = lower(l.term)
    GROUP BY 1
),
scored AS (
    SELECT t.business_id, t.date, coalesce(s.s, 0) AS score
    FROM t LEFT JOIN sums s ON t.tip_id = s.tip_id
)
SELECT business_id,
       CAST(year(timezone('UTC', date)) AS INTEGER) AS year,
       CAST(quarter(timezone('UTC', date)) AS INTEGER) AS quarter,
       CAST(count(*) AS BIGINT) AS tips,
       CAST(avg(score) AS DOUBLE) AS avg_score,
       CAST(count(*) FILTER (WHERE score > 0) AS DOUBLE) / count(*) AS positive_share
FROM scored
GROUP BY 1, 2, 3
