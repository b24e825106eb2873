-- Products with a dense key ranked by ProductID.
SELECT CAST(row_number() OVER (ORDER BY ProductID) AS BIGINT) AS ProductKey, * FROM products
