-- SHA-256 of the canonical values of the nine tracked product columns.
SELECT ProductID, sha256(coalesce(trim(ProductName, ' '), '<NULL>') || '||' || coalesce(CAST(SupplierID AS VARCHAR), '<NULL>') || '||' || coalesce(CAST(CategoryID AS VARCHAR), '<NULL>') || '||' || coalesce(trim(QuantityPerUnit, ' '), '<NULL>') || '||' || coalesce(CAST(CAST(UnitPrice AS DECIMAL(12,2)) AS VARCHAR), '<NULL>') || '||' || coalesce(CAST(UnitsInStock AS VARCHAR), '<NULL>') || '||' || coalesce(CAST(UnitsOnOrder AS VARCHAR), '<NULL>') || '||' || coalesce(CAST(ReorderLevel AS VARCHAR), '<NULL>') || '||' || CASE WHEN Discontinued THEN '1' ELSE '0' END) AS RowHash FROM products
