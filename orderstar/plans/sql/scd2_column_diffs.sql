-- Per tracked product column, changed products whose raw values differ.
WITH nights AS (SELECT DISTINCT SnapshotAt FROM product_snapshots ORDER BY SnapshotAt LIMIT 2),
one AS (SELECT DISTINCT ON (ProductID) * FROM product_snapshots WHERE SnapshotAt = (SELECT min(SnapshotAt) FROM nights)),
two AS (SELECT DISTINCT ON (ProductID) * FROM product_snapshots WHERE SnapshotAt = (SELECT max(SnapshotAt) FROM nights)),
cls AS (
  SELECT t.ProductID, t.*, o.ProductID AS old_id, sha256(coalesce(trim(o.ProductName, ' '), '<NULL>') || '||' || coalesce(CAST(o.SupplierID AS VARCHAR), '<NULL>') || '||' || coalesce(CAST(o.CategoryID AS VARCHAR), '<NULL>') || '||' || coalesce(trim(o.QuantityPerUnit, ' '), '<NULL>') || '||' || coalesce(CAST(CAST(o.UnitPrice AS DECIMAL(12,2)) AS VARCHAR), '<NULL>') || '||' || coalesce(CAST(o.UnitsInStock AS VARCHAR), '<NULL>') || '||' || coalesce(CAST(o.UnitsOnOrder AS VARCHAR), '<NULL>') || '||' || coalesce(CAST(o.ReorderLevel AS VARCHAR), '<NULL>') || '||' || coalesce(CASE WHEN o.Discontinued THEN '1' ELSE '0' END, '<NULL>')) AS OldHash, sha256(coalesce(trim(t.ProductName, ' '), '<NULL>') || '||' || coalesce(CAST(t.SupplierID AS VARCHAR), '<NULL>') || '||' || coalesce(CAST(t.CategoryID AS VARCHAR), '<NULL>') || '||' || coalesce(trim(t.QuantityPerUnit, ' '), '<NULL>') || '||' || coalesce(CAST(CAST(t.UnitPrice AS DECIMAL(12,2)) AS VARCHAR), '<NULL>') || '||' || coalesce(CAST(t.UnitsInStock AS VARCHAR), '<NULL>') || '||' || coalesce(CAST(t.UnitsOnOrder AS VARCHAR), '<NULL>') || '||' || coalesce(CAST(t.ReorderLevel AS VARCHAR), '<NULL>') || '||' || coalesce(CASE WHEN t.Discontinued THEN '1' ELSE '0' END, '<NULL>')) AS NewHash,
         o.ProductName AS old_ProductName, o.SupplierID AS old_SupplierID, o.CategoryID AS old_CategoryID, o.QuantityPerUnit AS old_QuantityPerUnit, o.UnitPrice AS old_UnitPrice, o.UnitsInStock AS old_UnitsInStock, o.UnitsOnOrder AS old_UnitsOnOrder, o.ReorderLevel AS old_ReorderLevel, o.Discontinued AS old_Discontinued,
         CASE WHEN o.ProductID IS NULL THEN 'new' WHEN sha256(coalesce(trim(o.ProductName, ' '), '<NULL>') || '||' || coalesce(CAST(o.SupplierID AS VARCHAR), '<NULL>') || '||' || coalesce(CAST(o.CategoryID AS VARCHAR), '<NULL>') || '||' || coalesce(trim(o.QuantityPerUnit, ' '), '<NULL>') || '||' || coalesce(CAST(CAST(o.UnitPrice AS DECIMAL(12,2)) AS VARCHAR), '<NULL>') || '||' || coalesce(CAST(o.UnitsInStock AS VARCHAR), '<NULL>') || '||' || coalesce(CAST(o.UnitsOnOrder AS VARCHAR), '<NULL>') || '||' || coalesce(CAST(o.ReorderLevel AS VARCHAR), '<NULL>') || '||' || coalesce(CASE WHEN o.Discontinued THEN '1' ELSE '0' END, '<NULL>')) <> sha256(coalesce(trim(t.ProductName, ' '), '<NULL>') || '||' || coalesce(CAST(t.SupplierID AS VARCHAR), '<NULL>') || '||' || coalesce(CAST(t.CategoryID AS VARCHAR), '<NULL>') || '||' || coalesce(trim(t.QuantityPerUnit, ' '), '<NULL>') || '||' || coalesce(CAST(CAST(t.UnitPrice AS DECIMAL(12,2)) AS VARCHAR), '<NULL>') || '||' || coalesce(CAST(t.UnitsInStock AS VARCHAR), '<NULL>') || '||' || coalesce(CAST(t.UnitsOnOrder AS VARCHAR), '<NULL>') || '||' || coalesce(CAST(t.ReorderLevel AS VARCHAR), '<NULL>') || '||' || coalesce(CASE WHEN t.Discontinued THEN '1' ELSE '0' END, '<NULL>')) THEN 'changed' ELSE 'unchanged' END AS Status
  FROM two t LEFT JOIN one o ON t.ProductID = o.ProductID), d AS (SELECT CAST(count(*) FILTER (WHERE ProductName IS DISTINCT FROM old_ProductName) AS BIGINT) AS ProductName, CAST(count(*) FILTER (WHERE SupplierID IS DISTINCT FROM old_SupplierID) AS BIGINT) AS SupplierID, CAST(count(*) FILTER (WHERE CategoryID IS DISTINCT FROM old_CategoryID) AS BIGINT) AS CategoryID, CAST(count(*) FILTER (WHERE QuantityPerUnit IS DISTINCT FROM old_QuantityPerUnit) AS BIGINT) AS QuantityPerUnit, CAST(count(*) FILTER (WHERE UnitPrice IS DISTINCT FROM old_UnitPrice) AS BIGINT) AS UnitPrice, CAST(count(*) FILTER (WHERE UnitsInStock IS DISTINCT FROM old_UnitsInStock) AS BIGINT) AS UnitsInStock, CAST(count(*) FILTER (WHERE UnitsOnOrder IS DISTINCT FROM old_UnitsOnOrder) AS BIGINT) AS UnitsOnOrder, CAST(count(*) FILTER (WHERE ReorderLevel IS DISTINCT FROM old_ReorderLevel) AS BIGINT) AS ReorderLevel, CAST(count(*) FILTER (WHERE Discontinued IS DISTINCT FROM old_Discontinued) AS BIGINT) AS Discontinued FROM cls WHERE Status = 'changed') SELECT ColumnName, ChangedRows FROM d UNPIVOT (ChangedRows FOR ColumnName IN (ProductName, SupplierID, CategoryID, QuantityPerUnit, UnitPrice, UnitsInStock, UnitsOnOrder, ReorderLevel, Discontinued))
