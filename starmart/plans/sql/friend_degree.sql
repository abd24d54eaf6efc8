-- Distinct friends listed, listing, and both, per id (self rows ignored).
WITH d AS (SELECT DISTINCT user_id AS a, friend_id AS b FROM friendships WHERE user_id <> friend_id),
o AS (SELECT a AS id, count(*) AS n FROM d GROUP BY 1),
i AS (SELECT b AS id, count(*) AS n FROM d GROUP BY 1),
m AS (SELECT x.a AS id, count(*) AS n FROM d x JOIN d y ON x.a = y.b AND x.b = y.a GROUP BY 1),
ids AS (SELECT a AS id FROM d UNION SELECT b FROM d)
SELECT ids.id AS user_id,
       CAST(coalesce(o.n, 0) AS BIGINT) AS out_degree,
       CAST(coalesce(i.n, 0) AS BIGINT) AS in_degree,
       CAST(coalesce(m.n, 0) AS BIGINT) AS mutual
FROM ids LEFT JOIN o USING (id) LEFT JOIN i USING (id) LEFT JOIN m USING (id)
