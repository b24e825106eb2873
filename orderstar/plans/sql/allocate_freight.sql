-- Per-line freight share of each order with lines, in integer cents rounded half-up.
SELECT h.OrderID, CAST(c.n AS BIGINT) AS LineCount, CAST(CAST((2 * CAST(coalesce(h.Freight, 0) * 100 AS BIGINT) + c.n) // (2 * c.n) AS DECIMAL(38,0)) / 100 AS DECIMAL(14,2)) AS AllocatedFreight FROM order_headers h JOIN (SELECT OrderID, count(*) AS n FROM order_details GROUP BY 1) c ON h.OrderID = c.OrderID
