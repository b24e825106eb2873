-- Lines of existing orders whose product, customer or employee does not resolve.
SELECT d.OrderID, d.ProductID,
       d.ProductID NOT IN (SELECT ProductID FROM products) AS MissingProduct,
       (CASE WHEN h.CustomerID IS NULL OR h.CustomerID = '' THEN NULL ELSE regexp_replace(h.CustomerID, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END) IS NULL OR (CASE WHEN h.CustomerID IS NULL OR h.CustomerID = '' THEN NULL ELSE regexp_replace(h.CustomerID, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END) NOT IN (SELECT CustomerID FROM customers) AS MissingCustomer,
       h.EmployeeID IS NULL OR h.EmployeeID NOT IN (SELECT EmployeeID FROM employees) AS MissingEmployee
FROM order_details d JOIN order_headers h ON d.OrderID = h.OrderID
WHERE d.ProductID NOT IN (SELECT ProductID FROM products)
   OR (CASE WHEN h.CustomerID IS NULL OR h.CustomerID = '' THEN NULL ELSE regexp_replace(h.CustomerID, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END) IS NULL OR (CASE WHEN h.CustomerID IS NULL OR h.CustomerID = '' THEN NULL ELSE regexp_replace(h.CustomerID, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END) NOT IN (SELECT CustomerID FROM customers)
   OR h.EmployeeID IS NULL OR h.EmployeeID NOT IN (SELECT EmployeeID FROM employees)
