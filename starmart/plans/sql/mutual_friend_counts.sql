-- Common neighbours of the ends of every edge of the simple undirected graph.
WITH e AS (
    SELECT DISTINCT least(user_id, friend_id) AS a, greatest(user_id, friend_id) AS b
    FROM friendships WHERE user_id <> friend_id
),
adj AS (SELECT a AS s, b AS t FROM e UNION ALL SELECT b, a FROM e),
common AS (
    SELECT x.s AS a, y.s AS b, count(*) AS c
    FROM adj x JOIN adj y ON x.t = y.t AND x.s < y.s
    GROUP BY 1, 2
)
SELECT e.a AS user_a, e.b AS user_b, CAST(coalesce(common.c, 0) AS BIGINT) AS common
FROM e LEFT JOIN common ON e.a = common.a AND e.b = common.b
