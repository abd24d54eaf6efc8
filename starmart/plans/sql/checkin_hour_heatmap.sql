-- Visits per ISO day of week and hour of day.
WITH tokens AS (
    SELECT regexp_replace(unnest(string_split(date, ', ')), '^\s+|\s+$', '', 'g') AS token
    FROM checkins WHERE date IS NOT NULL
), times AS (
    SELECT try_strptime(token, '%Y-%m-%d %H:%M:%S') AS t
    FROM tokens WHERE regexp_full_match(token, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
)
SELECT CAST(isodow(t) AS INTEGER) AS day_of_week, CAST(hour(t) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS visits
FROM times WHERE t IS NOT NULL
GROUP BY 1, 2
