-- Calendar keys of each order's three dates; NULL off the calendar.
SELECT OrderID, CASE WHEN CAST(OrderDate AS DATE) BETWEEN DATE '1990-01-01' AND DATE '2030-12-31' THEN CAST(strftime(OrderDate, '%Y%m%d') AS INTEGER) END AS OrderDateKey, CASE WHEN CAST(RequiredDate AS DATE) BETWEEN DATE '1990-01-01' AND DATE '2030-12-31' THEN CAST(strftime(RequiredDate, '%Y%m%d') AS INTEGER) END AS RequiredDateKey, CASE WHEN CAST(ShippedDate AS DATE) BETWEEN DATE '1990-01-01' AND DATE '2030-12-31' THEN CAST(strftime(ShippedDate, '%Y%m%d') AS INTEGER) END AS ShippedDateKey FROM order_headers
