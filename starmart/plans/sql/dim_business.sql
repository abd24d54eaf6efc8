-- Named businesses joined to their check-in rows' token counts, distinct.
WITH v AS (
    SELECT business_id,
           CAST(CASE WHEN date IS NULL THEN NULL
                     WHEN date = '' THEN 1
                     WHEN rtrim(date, ' ') = '' THEN 0
                     ELSE len(string_split(rtrim(date, ' '), ' ')) END AS INTEGER) AS visit_count
    FROM checkins
)
SELECT DISTINCT b.business_id, b.name, b.address, b.review_count, v.visit_count
FROM businesses b JOIN v ON b.business_id = v.business_id
WHERE b.name IS NOT NULL AND b.name <> ''
