-- Employees with a dense key ranked by EmployeeID.
SELECT CAST(row_number() OVER (ORDER BY EmployeeID) AS BIGINT) AS EmployeeKey, * FROM employees
