-- Initial employee history with dates at day grain.
SELECT CAST(row_number() OVER (ORDER BY EmployeeID) AS BIGINT) AS EmployeeKey, CAST(EmployeeID AS BIGINT) AS EmployeeAlternateKey, LastName, FirstName, Title, TitleOfCourtesy, CAST(BirthDate AS DATE) AS BirthDate, CAST(HireDate AS DATE) AS HireDate, Address, City, Region, PostalCode, Country, HomePhone, Extension, ReportsTo, TIMESTAMP '2025-01-01 22:00:00' AS StartDate, CAST(NULL AS TIMESTAMP) AS EndDate, 1 AS IsCurrent, CAST(1 AS BIGINT) AS Version FROM employees
