-- Parseable 'yyyy-MM-dd HH:mm:ss' visit tokens as UTC timestamps.
WITH tokens AS (
    SELECT business_id,
           regexp_replace(unnest(string_split(date, ', ')), '^\s+|\s+$', '', 'g') AS token
    FROM checkins WHERE date IS NOT NULL
)
SELECT business_id, try_strptime(token, '%Y-%m-%d %H:%M:%S') AS visit_time
FROM tokens
WHERE regexp_full_match(token, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
  AND try_strptime(token, '%Y-%m-%d %H:%M:%S') IS NOT NULL
