-- Elite, new, kept and lost members per year.
WITH e AS (SELECT DISTINCT user_id, year FROM elite_years)
SELECT CAST(y.year AS VARCHAR) AS year_label,
       (SELECT count(*) FROM e WHERE e.year = y.year) AS elite_members,
       (SELECT count(*) FROM e WHERE e.year = y.year
          AND NOT EXISTS (SELECT 1 FROM e p WHERE p.user_id = e.user_id AND p.year < e.year)) AS new_members,
       (SELECT count(*) FROM e WHERE e.year = y.year
          AND EXISTS (SELECT 1 FROM e p WHERE p.user_id = e.user_id AND p.year = e.year - 1)) AS kept_members,
       (SELECT count(*) FROM e WHERE e.year = y.year - 1
          AND NOT EXISTS (SELECT 1 FROM e n WHERE n.user_id = e.user_id AND n.year = e.year + 1)) AS lost_members
FROM (SELECT DISTINCT year FROM e) y
