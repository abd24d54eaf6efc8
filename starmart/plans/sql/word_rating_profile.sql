-- Reviews and mean rating per word, with its weight in the word list.
WITH r AS (SELECT row_number() OVER () AS rid, stars, text FROM reviews WHERE text IS NOT NULL AND stars IS NOT NULL),
words AS (SELECT DISTINCT rid, stars, lower(unnest(regexp_extract_all(text, '\p{L}+'))) AS word FROM r)
SELECT word, CAST(count(*) AS BIGINT) AS reviews, CAST(avg(stars) AS DOUBLE) AS avg_stars, any_value(l.weight) AS lexicon_weight
FROM words LEFT JOIN sentiment_lexicon l ON word = lower(l.term)
GROUP BY word
