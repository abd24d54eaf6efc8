-- Visits, reviews and tips per business and UTC quarter.
WITH tokens AS (
    SELECT business_id, regexp_replace(unnest(string_split(date, ', ')), '^\s+|\s+$', '', 'g') AS token
    FROM checkins WHERE date IS NOT NULL
),
events AS (
    SELECT business_id, try_strptime(token, '%Y-%m-%d %H:%M:%S') AS moment, 1 AS v, 0 AS r, 0 AS t FROM tokens
    WHERE regexp_full_match(token, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      AND try_strptime(token, '%Y-%m-%d %H:%M:%S') IS NOT NULL
    UNION ALL
    SELECT business_id, timezone('UTC', date), 0, 1, 0 FROM reviews WHERE date IS NOT NULL
    UNION ALL
    SELECT any_value(business_id), any_value(timezone('UTC', date)), 0, 0, 1 FROM tips GROUP BY tip_id
)
SELECT business_id, CAST(year(moment) AS INTEGER) AS year, CAST(quarter(moment) AS INTEGER) AS quarter,
       CAST(sum(v) AS BIGINT) AS visits, CAST(sum(r) AS BIGINT) AS reviews, CAST(sum(t) AS BIGINT) AS tips
FROM events
GROUP BY ALL
