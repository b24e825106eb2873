-- Changes first extracted after the cutoff at or below that time's checkpoint.
SELECT 'Orders' AS SourceTable, c.StartLSN, c.SeqVal, c.Operation, c.FirstProcessedAt
FROM (SELECT StartLSN, SeqVal, Operation, min(CDCProcessedAt) AS FirstProcessedAt FROM order_changes WHERE Operation <> 3 GROUP BY 1, 2, 3) c,
     (SELECT max({'l': StartLSN, 's': SeqVal}) AS ck FROM order_changes WHERE Operation <> 3 AND CDCProcessedAt <= TIMESTAMP '2025-02-01 00:00:00') k
WHERE c.FirstProcessedAt > TIMESTAMP '2025-02-01 00:00:00' AND (c.StartLSN < k.ck.l OR (c.StartLSN = k.ck.l AND c.SeqVal <= k.ck.s))
UNION ALL SELECT 'Order Details' AS SourceTable, c.StartLSN, c.SeqVal, c.Operation, c.FirstProcessedAt
FROM (SELECT StartLSN, SeqVal, Operation, min(CDCProcessedAt) AS FirstProcessedAt FROM detail_changes WHERE Operation <> 3 GROUP BY 1, 2, 3) c,
     (SELECT max({'l': StartLSN, 's': SeqVal}) AS ck FROM detail_changes WHERE Operation <> 3 AND CDCProcessedAt <= TIMESTAMP '2025-02-01 00:00:00') k
WHERE c.FirstProcessedAt > TIMESTAMP '2025-02-01 00:00:00' AND (c.StartLSN < k.ck.l OR (c.StartLSN = k.ck.l AND c.SeqVal <= k.ck.s))
UNION ALL SELECT 'Customers' AS SourceTable, c.StartLSN, c.SeqVal, c.Operation, c.FirstProcessedAt
FROM (SELECT StartLSN, SeqVal, Operation, min(CDCProcessedAt) AS FirstProcessedAt FROM customer_changes WHERE Operation <> 3 GROUP BY 1, 2, 3) c,
     (SELECT max({'l': StartLSN, 's': SeqVal}) AS ck FROM customer_changes WHERE Operation <> 3 AND CDCProcessedAt <= TIMESTAMP '2025-02-01 00:00:00') k
WHERE c.FirstProcessedAt > TIMESTAMP '2025-02-01 00:00:00' AND (c.StartLSN < k.ck.l OR (c.StartLSN = k.ck.l AND c.SeqVal <= k.ck.s))
