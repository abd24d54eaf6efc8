-- The two edges on the comment score with the highest information gain about the rating's class, of all pairs.
WITH r AS (
    SELECT row_number() OVER () AS rid, text, CASE WHEN stars > 3 THEN 1 WHEN stars < 3 THEN 2 ELSE 3 END AS class
    FROM reviews WHERE text IS NOT NULL AND stars IS NOT NULL
),
sums AS (
    SELECT w.rid, sum(l.weight) AS s
    FROM (SELECT rid, lower(unnest(regexp_extract_all(text, '\p{L}+'))) AS word FROM r) w
    JOIN sentiment_lexicon l ON w.word = lower(l.term)
    GROUP BY 1
),
counts AS (
    SELECT CAST(coalesce(s.s, 0) AS INTEGER) AS score, class, count(*) AS n FROM r LEFT JOIN sums s USING (rid) GROUP BY ALL
),
scores AS (SELECT DISTINCT score FROM counts),
parts AS (
    SELECT a.score AS e1, b.score AS e2, CASE WHEN c.score < a.score THEN 1 WHEN c.score < b.score THEN 2 ELSE 3 END AS part,
           c.class, sum(c.n) AS n
    FROM scores a JOIN scores b ON a.score < b.score AND a.score > (SELECT min(score) FROM scores) CROSS JOIN counts c
    GROUP BY ALL
),
entropy AS (
    SELECT e1, e2, -sum(n * log2(n / total)) / sum(n) AS h
    FROM (SELECT *, sum(n) OVER (PARTITION BY e1, e2, part) AS total FROM parts) GROUP BY 1, 2
),
best AS (SELECT e1, e2 FROM entropy WHERE h <= (SELECT min(h) FROM entropy) + 1e-9 ORDER BY e1, e2 LIMIT 1)
SELECT CASE part WHEN 1 THEN 'negative' WHEN 2 THEN 'neutral' ELSE 'positive' END AS label,
       CASE part WHEN 2 THEN e1 WHEN 3 THEN e2 END AS lower,
       CASE part WHEN 1 THEN e1 WHEN 2 THEN e2 END AS upper,
       CAST(sum(n) AS BIGINT) AS reviews,
       CAST(coalesce(sum(n) FILTER (WHERE class = 1), 0) AS BIGINT) AS pos_rating,
       CAST(coalesce(sum(n) FILTER (WHERE class = 2), 0) AS BIGINT) AS neg_rating,
       CAST(coalesce(sum(n) FILTER (WHERE class = 3), 0) AS BIGINT) AS neut_rating
FROM parts JOIN best USING (e1, e2)
GROUP BY part, e1, e2
