-- Every review row with the UTC year and quarter of its date.
SELECT business_id, user_id,
       CAST(year(timezone('UTC', date)) AS INTEGER) AS year,
       CAST(quarter(timezone('UTC', date)) AS INTEGER) AS quarter,
       stars, spark_partition
FROM reviews
