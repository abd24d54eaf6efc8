-- Versions of every review: its rating, from when until when.
WITH v AS (SELECT DISTINCT review_id, date, stars FROM reviews WHERE date IS NOT NULL)
SELECT review_id,
       CAST(row_number() OVER w AS INTEGER) AS version,
       stars,
       date AS valid_from,
       lead(date) OVER w AS valid_to
FROM v
WINDOW w AS (PARTITION BY review_id ORDER BY date, stars NULLS FIRST)
