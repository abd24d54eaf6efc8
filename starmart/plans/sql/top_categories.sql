-- Twenty non-empty labels carried by the most businesses, ties by label.
WITH labels AS (
    SELECT DISTINCT business_id, category FROM (
        SELECT business_id, unnest(string_split(categories, ', ')) AS category
        FROM businesses WHERE categories IS NOT NULL) AS x
    WHERE category <> ''
), counts AS (
    SELECT category, count(*) AS businesses FROM labels GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY businesses DESC, category) AS INTEGER) AS rank,
       category, CAST(businesses AS BIGINT) AS businesses
FROM counts
ORDER BY businesses DESC, category
LIMIT 20
