-- Raw spellings and businesses per normalised city.
SELECT lower(regexp_replace(city, '^\s+|\s+$', '', 'g')) AS city_key,
       CAST(count(DISTINCT city) AS BIGINT) AS spellings,
       CAST(count(DISTINCT business_id) AS BIGINT) AS businesses
FROM businesses
GROUP BY 1
