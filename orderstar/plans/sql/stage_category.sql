-- Categories with a dense key ranked by CategoryID.
SELECT CAST(row_number() OVER (ORDER BY CategoryID) AS BIGINT) AS CategoryKey, * FROM categories
