-- Per product of the replayed history: versions, current and open rows, gaps, first start.
WITH s AS (SELECT DISTINCT ON (ProductID, SnapshotAt) * FROM product_snapshots ),
c AS (SELECT ProductID, SnapshotAt, ProductName, SupplierID, CategoryID, QuantityPerUnit, UnitPrice, UnitsInStock, UnitsOnOrder, ReorderLevel, Discontinued, trim(ProductName, ' ') AS c0, CAST(SupplierID AS VARCHAR) AS c1, CAST(CategoryID AS VARCHAR) AS c2, trim(QuantityPerUnit, ' ') AS c3, CAST(CAST(UnitPrice AS DECIMAL(12,2)) AS VARCHAR) AS c4, CAST(UnitsInStock AS VARCHAR) AS c5, CAST(UnitsOnOrder AS VARCHAR) AS c6, CAST(ReorderLevel AS VARCHAR) AS c7, CASE WHEN Discontinued THEN '1' ELSE '0' END AS c8 FROM s),
l AS (SELECT *, row_number() OVER w AS rn, lag(c0) OVER w AS p0, lag(c1) OVER w AS p1, lag(c2) OVER w AS p2, lag(c3) OVER w AS p3, lag(c4) OVER w AS p4, lag(c5) OVER w AS p5, lag(c6) OVER w AS p6, lag(c7) OVER w AS p7, lag(c8) OVER w AS p8 FROM c WINDOW w AS (PARTITION BY ProductID ORDER BY SnapshotAt)),
v AS (SELECT * FROM l WHERE rn = 1 OR c0 IS DISTINCT FROM p0 OR c1 IS DISTINCT FROM p1 OR c2 IS DISTINCT FROM p2 OR c3 IS DISTINCT FROM p3 OR c4 IS DISTINCT FROM p4 OR c5 IS DISTINCT FROM p5 OR c6 IS DISTINCT FROM p6 OR c7 IS DISTINCT FROM p7 OR c8 IS DISTINCT FROM p8),
vv AS (SELECT *, row_number() OVER w AS Version, lead(SnapshotAt) OVER w AS EndDate, min(SnapshotAt) OVER (PARTITION BY ProductID) AS first_night
       FROM v WINDOW w AS (PARTITION BY ProductID ORDER BY SnapshotAt)),
k AS (SELECT ProductID, row_number() OVER (ORDER BY first_night, ProductID) AS ProductKey FROM (SELECT DISTINCT ProductID, first_night FROM vv)),
hist AS (
SELECT CAST(k.ProductKey AS BIGINT) AS ProductKey, CAST(vv.ProductID AS BIGINT) AS ProductAlternateKey, vv.ProductName, vv.SupplierID, vv.CategoryID, vv.QuantityPerUnit, vv.UnitPrice, vv.UnitsInStock, vv.UnitsOnOrder, vv.ReorderLevel, vv.Discontinued,
       vv.SnapshotAt AS StartDate, vv.EndDate, CASE WHEN vv.EndDate IS NULL THEN 1 ELSE 0 END AS IsCurrent, CAST(vv.Version AS BIGINT) AS Version
FROM vv JOIN k ON vv.ProductID = k.ProductID),
g AS (SELECT *, lag(Version) OVER w AS pv, lag(EndDate) OVER w AS pe FROM hist WINDOW w AS (PARTITION BY ProductAlternateKey ORDER BY Version))
SELECT ProductAlternateKey, CAST(count(*) AS BIGINT) AS Versions, CAST(max(Version) AS BIGINT) AS MaxVersion,
       CAST(count(*) FILTER (WHERE IsCurrent = 1) AS BIGINT) AS CurrentRows, CAST(count(*) FILTER (WHERE EndDate IS NULL) AS BIGINT) AS OpenRows,
       CAST(count(*) FILTER (WHERE Version > 1 AND (pv IS NULL OR pv <> Version - 1 OR StartDate IS DISTINCT FROM pe)) AS BIGINT) AS Gaps,
       min(StartDate) FILTER (WHERE Version = 1) AS FirstStart
FROM g GROUP BY 1
