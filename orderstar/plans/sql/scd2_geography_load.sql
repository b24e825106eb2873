-- Initial geography history keyed by the hash of the staging key.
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
)
SELECT GeographyKey, sha256(CAST(GeographyKey AS VARCHAR)) AS GeographyAlternateKey, Country, Region, City, PostalCode, Address,
       TIMESTAMP '2025-01-01 22:00:00' AS StartDate, CAST(NULL AS TIMESTAMP) AS EndDate, 1 AS IsCurrent, CAST(1 AS BIGINT) AS Version FROM geo
