-- Check-in strings split at single spaces, trailing empty tokens dropped.
SELECT business_id,
       unnest(CASE WHEN date = '' THEN ['']
                   WHEN rtrim(date, ' ') = '' THEN CAST([] AS VARCHAR[])
                   ELSE string_split(rtrim(date, ' '), ' ') END) AS visit
FROM checkins
WHERE date IS NOT NULL
