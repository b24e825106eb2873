-- Gross, discount amount and net of every order line.
SELECT OrderID, ProductID, CAST(round(UnitPrice * Quantity, 2) AS DECIMAL(14,2)) AS GrossSales, CAST(round(round(UnitPrice * Quantity, 2) * Discount, 2) AS DECIMAL(14,2)) AS DiscountAmount, CAST(round(UnitPrice * Quantity, 2) - round(round(UnitPrice * Quantity, 2) * Discount, 2) AS DECIMAL(14,2)) AS NetSales FROM order_details
