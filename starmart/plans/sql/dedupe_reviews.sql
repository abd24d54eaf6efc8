-- Distinct review rows over all columns.
SELECT DISTINCT * FROM reviews
