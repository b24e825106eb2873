-- Tombstones of baseline lines with a line delete, at the earliest delete.
WITH members AS (
  SELECT DISTINCT Country, Region, City, PostalCode, Address FROM (
    SELECT Country, Region, City, PostalCode, Address FROM customers
    UNION ALL SELECT Country, Region, City, PostalCode, Address FROM suppliers
    UNION ALL SELECT Country, Region, City, PostalCode, Address FROM employees
    UNION ALL SELECT ShipCountry, ShipRegion, ShipCity, ShipPostalCode, ShipAddress FROM order_headers WHERE ShipCountry IS NOT NULL)
), geo AS (
  SELECT CAST(row_number() OVER (ORDER BY Country ASC NULLS FIRST, Region ASC NULLS FIRST, City ASC NULLS FIRST,
                                  PostalCode ASC NULLS FIRST, Address ASC NULLS FIRST) AS BIGINT) AS GeographyKey,
         Country, Region, City, PostalCode, Address
  FROM members
), ship_members AS (
  SELECT trim(Country, ' ') AS c, trim(City, ' ') AS ci, coalesce(trim(Region, ' '), '') AS r, coalesce(trim(PostalCode, ' '), '') AS p,
         coalesce(trim(Address, ' '), '') AS a, min(GeographyKey) AS GeographyKey
  FROM geo WHERE Country IS NOT NULL AND City IS NOT NULL GROUP BY ALL
), ship_keys AS (
  SELECT h.OrderID, m.GeographyKey
  FROM order_headers h LEFT JOIN ship_members m
    ON CASE WHEN h.ShipCountry IS NULL OR h.ShipCountry = '' THEN NULL ELSE regexp_replace(h.ShipCountry, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END = m.c AND CASE WHEN h.ShipCity IS NULL OR h.ShipCity = '' THEN NULL ELSE regexp_replace(h.ShipCity, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END = m.ci
   AND coalesce(CASE WHEN h.ShipRegion IS NULL OR h.ShipRegion = '' THEN NULL ELSE regexp_replace(h.ShipRegion, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END, '') = m.r AND coalesce(CASE WHEN h.ShipPostalCode IS NULL OR h.ShipPostalCode = '' THEN NULL ELSE regexp_replace(h.ShipPostalCode, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END, '') = m.p
   AND coalesce(CASE WHEN h.ShipAddress IS NULL OR h.ShipAddress = '' THEN NULL ELSE regexp_replace(h.ShipAddress, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END, '') = m.a
),
sp AS (SELECT CAST(row_number() OVER (ORDER BY ProductID) AS BIGINT) AS ProductKey, * FROM products),
sc AS (SELECT CAST(row_number() OVER (ORDER BY CustomerID) AS BIGINT) AS CustomerKey, * FROM customers),
se AS (SELECT CAST(row_number() OVER (ORDER BY EmployeeID) AS BIGINT) AS EmployeeKey, * FROM employees),
lines AS (
  SELECT d.OrderID, d.ProductID, d.UnitPrice, d.Quantity, d.Discount,
         CASE WHEN h.CustomerID IS NULL OR h.CustomerID = '' THEN NULL ELSE regexp_replace(h.CustomerID, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END AS cust, h.EmployeeID, h.OrderDate, h.RequiredDate, h.ShippedDate,
         CAST(coalesce(h.Freight, 0) * 100 AS BIGINT) AS fc,
         count(*) OVER (PARTITION BY d.OrderID) AS n,
         round(d.UnitPrice * d.Quantity, 2) AS g
  FROM order_details d JOIN order_headers h ON d.OrderID = h.OrderID
), fact AS (
  SELECT CAST(row_number() OVER (ORDER BY l.OrderID, l.ProductID) AS BIGINT) AS SalesKey,
         l.OrderID, sp.ProductKey, sc.CustomerKey, se.EmployeeKey,
         CASE WHEN CAST(l.OrderDate AS DATE) BETWEEN DATE '1990-01-01' AND DATE '2030-12-31' THEN CAST(strftime(l.OrderDate, '%Y%m%d') AS INTEGER) END AS OrderDateKey, CASE WHEN CAST(l.RequiredDate AS DATE) BETWEEN DATE '1990-01-01' AND DATE '2030-12-31' THEN CAST(strftime(l.RequiredDate, '%Y%m%d') AS INTEGER) END AS RequiredDateKey,
         CASE WHEN CAST(l.ShippedDate AS DATE) BETWEEN DATE '1990-01-01' AND DATE '2030-12-31' THEN CAST(strftime(l.ShippedDate, '%Y%m%d') AS INTEGER) END AS ShippedDateKey, k.GeographyKey,
         l.UnitPrice, l.Quantity, l.Discount,
         CAST(l.g AS DECIMAL(14,2)) AS GrossSales,
         CAST(round(l.g * l.Discount, 2) AS DECIMAL(14,2)) AS DiscountAmount,
         CAST(l.g - round(l.g * l.Discount, 2) AS DECIMAL(14,2)) AS NetSales,
         CAST(CAST((2 * l.fc + l.n) // (2 * l.n) AS DECIMAL(38,0)) / 100 AS DECIMAL(14,2)) AS AllocatedFreight,
         l.ProductID AS _pid
  FROM lines l
  LEFT JOIN sp ON l.ProductID = sp.ProductID
  LEFT JOIN sc ON l.cust = sc.CustomerID
  LEFT JOIN se ON l.EmployeeID = se.EmployeeID
  LEFT JOIN ship_keys k ON l.OrderID = k.OrderID
),
baseline AS (SELECT SalesKey, OrderID, CAST(_pid AS BIGINT) AS ProductID, ProductKey, CustomerKey, EmployeeKey, OrderDateKey, RequiredDateKey, ShippedDateKey, GeographyKey,
       UnitPrice, Quantity, Discount, GrossSales, DiscountAmount, NetSales, AllocatedFreight,
       'I' AS CDCOperation, CAST(1 AS BIGINT) AS CDCVersion, 0 AS IsDeleted, TIMESTAMP '2025-01-01 22:00:00' AS CDCProcessedAt,
       CAST(NULL AS VARCHAR) AS CDCStartLSN, CAST(NULL AS VARCHAR) AS CDCSeqVal, CAST(NULL AS VARCHAR) AS CDCSourceTable
FROM fact WHERE ProductKey IS NOT NULL),
co AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY StartLSN, SeqVal, Operation ORDER BY CDCProcessedAt DESC) AS rn FROM order_changes WHERE Operation <> 3 ) WHERE rn = 1), cd AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY StartLSN, SeqVal, Operation ORDER BY CDCProcessedAt DESC) AS rn FROM detail_changes WHERE Operation <> 3 ) WHERE rn = 1),
ld AS (SELECT OrderID AS o, ProductID AS p, min({'l': StartLSN, 's': SeqVal}) AS d FROM cd WHERE Operation = 1 GROUP BY 1, 2),
od AS (SELECT OrderID AS o, min({'l': StartLSN, 's': SeqVal}) AS d FROM co WHERE Operation = 1 GROUP BY 1),
line_t AS (
  SELECT b.SalesKey, b.OrderID, b.ProductID, b.ProductKey, b.CustomerKey, b.EmployeeKey, b.OrderDateKey, b.RequiredDateKey, b.ShippedDateKey, b.GeographyKey, b.UnitPrice, b.Quantity, b.Discount, b.GrossSales, b.DiscountAmount, b.NetSales, b.AllocatedFreight, 'D' AS CDCOperation, CAST(b.CDCVersion + 1 AS BIGINT) AS CDCVersion, 1 AS IsDeleted,
         TIMESTAMP '2025-03-02 22:00:00' AS CDCProcessedAt, ld.d.l AS CDCStartLSN, ld.d.s AS CDCSeqVal, 'Order Details' AS CDCSourceTable
  FROM baseline b JOIN ld ON b.OrderID = ld.o AND b.ProductID = ld.p),
order_t AS (
  SELECT b.SalesKey, b.OrderID, b.ProductID, b.ProductKey, b.CustomerKey, b.EmployeeKey, b.OrderDateKey, b.RequiredDateKey, b.ShippedDateKey, b.GeographyKey, b.UnitPrice, b.Quantity, b.Discount, b.GrossSales, b.DiscountAmount, b.NetSales, b.AllocatedFreight, 'D' AS CDCOperation, CAST(b.CDCVersion + 1 AS BIGINT) AS CDCVersion, 1 AS IsDeleted,
         TIMESTAMP '2025-03-02 22:00:00' AS CDCProcessedAt, od.d.l AS CDCStartLSN, od.d.s AS CDCSeqVal, 'Orders' AS CDCSourceTable
  FROM baseline b JOIN od ON b.OrderID = od.o),
log AS (
  SELECT * FROM baseline UNION ALL SELECT * FROM line_t
  UNION ALL SELECT * FROM order_t t WHERE NOT EXISTS (SELECT 1 FROM line_t x WHERE x.OrderID = t.OrderID AND x.ProductID = t.ProductID)) SELECT * FROM line_t
