-- One row per failing review row and reason.
WITH r AS (
    SELECT review_id,
           [CASE WHEN stars IS NULL THEN 'stars_missing' END,
            CASE WHEN stars IS NOT NULL AND (stars < 1 OR stars > 5) THEN 'stars_out_of_range' END,
            CASE WHEN date IS NULL THEN 'date_missing' END,
            CASE WHEN NOT EXISTS (SELECT 1 FROM members m WHERE m.user_id = x.user_id) THEN 'unknown_user' END,
            CASE WHEN NOT EXISTS (SELECT 1 FROM businesses b WHERE b.business_id = x.business_id) THEN 'unknown_business' END
           ] AS reasons
    FROM reviews x
)
SELECT review_id, reason FROM (SELECT review_id, unnest(reasons) AS reason FROM r) AS y
WHERE reason IS NOT NULL
