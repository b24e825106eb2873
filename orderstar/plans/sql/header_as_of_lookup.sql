-- Header in force at each line change: last before, else the order's last, else the snapshot.
WITH o AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY StartLSN, SeqVal, Operation ORDER BY CDCProcessedAt DESC) AS rn FROM order_changes WHERE Operation <> 3 ) WHERE rn = 1), d AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY StartLSN, SeqVal, Operation ORDER BY CDCProcessedAt DESC) AS rn FROM detail_changes WHERE Operation <> 3 ) WHERE rn = 1),
e AS (
  SELECT OrderID, StartLSN, SeqVal, Operation, 0 AS kind, CAST(NULL AS BIGINT) AS ProductID,
         {'HeaderLSN': StartLSN, 'HeaderSeqVal': SeqVal, 'CustomerID': CustomerID, 'EmployeeID': EmployeeID, 'OrderDate': OrderDate, 'Freight': Freight} AS h
  FROM o
  UNION ALL
  SELECT OrderID, StartLSN, SeqVal, Operation, 1, ProductID, NULL FROM d),
w AS (
  SELECT *, last_value(h IGNORE NULLS) OVER (PARTITION BY OrderID ORDER BY StartLSN, SeqVal, kind, Operation ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hb,
            last_value(h IGNORE NULLS) OVER (PARTITION BY OrderID ORDER BY StartLSN, SeqVal, kind, Operation ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS hl
  FROM e),
x AS (
  SELECT w.StartLSN, w.SeqVal, w.Operation, w.OrderID, w.ProductID,
         CASE WHEN hb IS NOT NULL THEN 'before' WHEN hl IS NOT NULL THEN 'later' WHEN s.OrderID IS NOT NULL THEN 'snapshot' END AS HeaderSource,
         coalesce(hb, hl, {'HeaderLSN': CAST(NULL AS VARCHAR), 'HeaderSeqVal': CAST(NULL AS VARCHAR), 'CustomerID': s.CustomerID, 'EmployeeID': s.EmployeeID, 'OrderDate': s.OrderDate, 'Freight': s.Freight}) AS p
  FROM w LEFT JOIN order_headers s ON w.OrderID = s.OrderID
  WHERE w.kind = 1)
SELECT StartLSN, SeqVal, Operation, OrderID, ProductID, HeaderSource, p.HeaderLSN AS HeaderLSN, p.HeaderSeqVal AS HeaderSeqVal,
       p.CustomerID AS CustomerID, p.EmployeeID AS EmployeeID, p.OrderDate AS OrderDate, p.Freight AS Freight FROM x
