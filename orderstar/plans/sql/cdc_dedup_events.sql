-- One line event per position, operation and line, values of the latest copy.
SELECT StartLSN, SeqVal, Operation, OrderID, ProductID, UnitPrice, Quantity, Discount FROM (SELECT *, row_number() OVER (PARTITION BY StartLSN, SeqVal, Operation, OrderID, ProductID ORDER BY CDCProcessedAt DESC) AS rn FROM detail_changes WHERE Operation <> 3) WHERE rn = 1
