-- Mean lexicon score and positive share of review text per star value.
WITH r AS (SELECT row_number() OVER () AS rid, stars, text FROM reviews WHERE text IS NOT NULL),
words AS (
    SELECT rid, lower(unnest(regexp_extract_all(text, '\p{L}+'))) AS word FROM r
),
sums AS (
    SELECT w.rid, sum(l.weight) AS s
    FROM words w JOIN sentiment_lexicon l ON w.word = lower(l.term)
    GROUP BY 1
),
scored AS (
    SELECT r.stars, coalesce(s.s, 0) AS score FROM r LEFT JOIN sums s ON r.rid = s.rid
)
SELECT stars,
       CAST(count(*) AS BIGINT) AS reviews,
       CAST(avg(score) AS DOUBLE) AS avg_score,
       CAST(count(*) FILTER (WHERE score > 0) AS DOUBLE) / count(*) AS positive_share
FROM scored
GROUP BY 1
