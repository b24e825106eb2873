-- Net sales per year and quarter, the final state of the streaming aggregate.
WITH priced AS (
  SELECT d.OrderID, d.ProductID, h.OrderDate, h.CustomerID, h.EmployeeID, h.ShipCountry, h.Freight,
         round(d.UnitPrice * d.Quantity, 2) AS GrossSales, d.Discount
  FROM order_details d JOIN order_headers h ON d.OrderID = h.OrderID
), lines AS (
  SELECT *, round(GrossSales * Discount, 2) AS DiscountAmount,
         GrossSales - round(GrossSales * Discount, 2) AS NetSales
  FROM priced
)
SELECT CAST(year(OrderDate) AS INTEGER) AS Year, CAST(quarter(OrderDate) AS INTEGER) AS Quarter,
       year(OrderDate) || '-Q' || quarter(OrderDate) AS QuarterLabel,
       CAST(sum(NetSales) AS DECIMAL(24,2)) AS NetSales
FROM lines GROUP BY 1, 2, 3
