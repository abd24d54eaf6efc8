-- Triangles of the simple undirected graph through each vertex.
WITH e AS (
    SELECT DISTINCT least(user_id, friend_id) AS a, greatest(user_id, friend_id) AS b
    FROM friendships WHERE user_id <> friend_id
),
tri AS (
    SELECT e1.a AS u, e1.b AS v, e2.b AS w
    FROM e e1 JOIN e e2 ON e1.a = e2.a AND e1.b < e2.b
    JOIN e e3 ON e3.a = e1.b AND e3.b = e2.b
),
ids AS (SELECT user_id AS id FROM friendships UNION SELECT friend_id FROM friendships),
per AS (
    SELECT id, count(*) AS n
    FROM (SELECT u AS id FROM tri UNION ALL SELECT v FROM tri UNION ALL SELECT w FROM tri) AS x
    GROUP BY 1
)
SELECT ids.id AS user_id, CAST(coalesce(per.n, 0) AS BIGINT) AS triangles
FROM ids LEFT JOIN per USING (id)
