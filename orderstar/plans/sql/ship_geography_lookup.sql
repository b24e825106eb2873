-- Ship-to address of each order resolved to the lowest matching geography key.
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
) SELECT OrderID, GeographyKey FROM ship_keys
