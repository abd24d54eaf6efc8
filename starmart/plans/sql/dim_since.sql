-- Distinct sign-up days of members with a name and a sign-up date, keyed yyyyMMdd.
SELECT DISTINCT
       CAST(year(member_since) * 10000 + month(member_since) * 100 + day(member_since) AS BIGINT) AS since_id,
       member_since,
       CAST(year(member_since) AS INTEGER) AS year,
       CAST(month(member_since) AS INTEGER) AS month,
       CAST(day(member_since) AS INTEGER) AS day
FROM members
WHERE name IS NOT NULL AND member_since IS NOT NULL
