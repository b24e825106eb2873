-- Customer values over their declared length, and missing ids.
SELECT CustomerID, 'CustomerID' AS ColumnName, CAST(length(CustomerID) AS INTEGER) AS Length, 'too_long' AS Rule FROM customers WHERE length(CustomerID) > 10
UNION ALL SELECT CustomerID, 'CompanyName' AS ColumnName, CAST(length(CompanyName) AS INTEGER) AS Length, 'too_long' AS Rule FROM customers WHERE length(CompanyName) > 100
UNION ALL SELECT CustomerID, 'ContactName' AS ColumnName, CAST(length(ContactName) AS INTEGER) AS Length, 'too_long' AS Rule FROM customers WHERE length(ContactName) > 100
UNION ALL SELECT CustomerID, 'ContactTitle' AS ColumnName, CAST(length(ContactTitle) AS INTEGER) AS Length, 'too_long' AS Rule FROM customers WHERE length(ContactTitle) > 100
UNION ALL SELECT CustomerID, 'Address' AS ColumnName, CAST(length(Address) AS INTEGER) AS Length, 'too_long' AS Rule FROM customers WHERE length(Address) > 255
UNION ALL SELECT CustomerID, 'City' AS ColumnName, CAST(length(City) AS INTEGER) AS Length, 'too_long' AS Rule FROM customers WHERE length(City) > 100
UNION ALL SELECT CustomerID, 'Region' AS ColumnName, CAST(length(Region) AS INTEGER) AS Length, 'too_long' AS Rule FROM customers WHERE length(Region) > 100
UNION ALL SELECT CustomerID, 'PostalCode' AS ColumnName, CAST(length(PostalCode) AS INTEGER) AS Length, 'too_long' AS Rule FROM customers WHERE length(PostalCode) > 20
UNION ALL SELECT CustomerID, 'Country' AS ColumnName, CAST(length(Country) AS INTEGER) AS Length, 'too_long' AS Rule FROM customers WHERE length(Country) > 100
UNION ALL SELECT CustomerID, 'Phone' AS ColumnName, CAST(length(Phone) AS INTEGER) AS Length, 'too_long' AS Rule FROM customers WHERE length(Phone) > 50
UNION ALL SELECT CustomerID, 'Fax' AS ColumnName, CAST(length(Fax) AS INTEGER) AS Length, 'too_long' AS Rule FROM customers WHERE length(Fax) > 50
UNION ALL SELECT CustomerID, 'CustomerID', CAST(NULL AS INTEGER), 'required' FROM customers WHERE CustomerID IS NULL
