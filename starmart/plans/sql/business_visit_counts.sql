-- Non-blank comma-plus-space separated visits per business.
SELECT business_id,
       CAST(coalesce(sum(len(list_filter(string_split(date, ', '),
                                         lambda t: NOT regexp_full_match(t, '\s*')))), 0) AS BIGINT) AS visits
FROM checkins
GROUP BY business_id
