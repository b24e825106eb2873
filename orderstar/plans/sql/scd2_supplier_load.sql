-- Initial supplier history: every supplier at version 1.
SELECT CAST(row_number() OVER (ORDER BY SupplierID) AS BIGINT) AS SupplierKey, CAST(SupplierID AS BIGINT) AS SupplierAlternateKey, CompanyName, ContactName, ContactTitle, Address, City, Region, PostalCode, Country, Phone, Fax, HomePage, TIMESTAMP '2025-01-01 22:00:00' AS StartDate, CAST(NULL AS TIMESTAMP) AS EndDate, 1 AS IsCurrent, CAST(1 AS BIGINT) AS Version FROM suppliers
