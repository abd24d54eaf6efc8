-- Sum of lexicon weights of the lower-cased letter runs of each distinct tip.
WITH t AS (SELECT DISTINCT tip_id, text FROM tips),
words AS (
    SELECT tip_id, lower(unnest(regexp_extract_all(text, '\p{L}+'))) AS word
    FROM t WHERE text IS NOT NULL
),
sums AS (
    SELECT w.tip_id, sum(l.weight) AS s
    FROM words w JOIN sentiment_lexicon l ON w.word = lower(l.term)
    GROUP BY 1
),
scored AS (
    SELECT t.tip_id, CASE WHEN t.text IS NULL THEN NULL ELSE CAST(coalesce(s.s, 0) AS INTEGER) END AS score
    FROM t LEFT JOIN sums s ON t.tip_id = s.tip_id
)
SELECT tip_id, score,
       CASE WHEN score > 0 THEN 'positive' WHEN score < 0 THEN 'negative'
            WHEN score = 0 THEN 'neutral' END AS label
FROM scored
