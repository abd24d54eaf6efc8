-- Per non-empty category label, over distinct businesses with hours: businesses,
-- mean days with hours, mean weekly open hours (a close at or before the opening
-- runs past midnight; unreadable days add no hours).
WITH b AS (
    SELECT DISTINCT ON (business_id) business_id, categories, hours
    FROM businesses WHERE hours IS NOT NULL
), days AS (
    SELECT business_id, unnest([hours.monday, hours.tuesday, hours.wednesday, hours.thursday,
                                hours.friday, hours.saturday, hours.sunday]) AS d
    FROM b
), parsed AS (
    SELECT business_id, d,
           CASE WHEN regexp_full_match(d, '\d{1,2}:\d{1,2}-\d{1,2}:\d{1,2}') THEN
               CAST(regexp_extract(d, '^(\d+):(\d+)-(\d+):(\d+)$', 3) AS INTEGER) * 60
             + CAST(regexp_extract(d, '^(\d+):(\d+)-(\d+):(\d+)$', 4) AS INTEGER)
             - CAST(regexp_extract(d, '^(\d+):(\d+)-(\d+):(\d+)$', 1) AS INTEGER) * 60
             - CAST(regexp_extract(d, '^(\d+):(\d+)-(\d+):(\d+)$', 2) AS INTEGER)
           END AS diff
    FROM days
), per_business AS (
    SELECT business_id,
           count(d) AS open_days,
           coalesce(sum(CASE WHEN diff IS NULL THEN 0 WHEN diff > 0 THEN diff ELSE diff + 1440 END), 0) AS minutes
    FROM parsed GROUP BY 1
), labels AS (
    SELECT DISTINCT business_id, category FROM (
        SELECT business_id, unnest(string_split(categories, ', ')) AS category
        FROM businesses WHERE categories IS NOT NULL) AS x
    WHERE category <> ''
)
SELECT l.category,
       CAST(count(*) AS BIGINT) AS businesses,
       CAST(avg(p.open_days) AS DOUBLE) AS avg_open_days,
       CAST(avg(p.minutes) / 60.0 AS DOUBLE) AS avg_weekly_hours
FROM labels l JOIN per_business p ON l.business_id = p.business_id
GROUP BY 1
