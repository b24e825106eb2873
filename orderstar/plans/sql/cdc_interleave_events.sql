-- Clean header and line events in log order, lines first on equal positions.
WITH o AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY StartLSN, SeqVal, Operation ORDER BY CDCProcessedAt DESC) AS rn FROM order_changes WHERE Operation <> 3 ) WHERE rn = 1), d AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY StartLSN, SeqVal, Operation ORDER BY CDCProcessedAt DESC) AS rn FROM detail_changes WHERE Operation <> 3 ) WHERE rn = 1),
e AS (SELECT 'Orders' AS SourceTable, StartLSN, SeqVal, Operation, OrderID, CAST(NULL AS BIGINT) AS ProductID, 1 AS src FROM o
      UNION ALL SELECT 'Order Details', StartLSN, SeqVal, Operation, OrderID, ProductID, 0 FROM d)
SELECT CAST(row_number() OVER (ORDER BY StartLSN, SeqVal, src, Operation) AS BIGINT) AS EventSeq, SourceTable, StartLSN, SeqVal, Operation, OrderID, ProductID FROM e
