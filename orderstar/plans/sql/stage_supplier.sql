-- Suppliers with a dense key ranked by SupplierID.
SELECT CAST(row_number() OVER (ORDER BY SupplierID) AS BIGINT) AS SupplierKey, * FROM suppliers
