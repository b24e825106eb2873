-- Customers with a dense key ranked by CustomerID.
SELECT CAST(row_number() OVER (ORDER BY CustomerID) AS BIGINT) AS CustomerKey, * FROM customers
