-- Rows kept and greatest kept position of each cleaned feed.
SELECT 'Orders' AS TableName, CAST(count(*) AS BIGINT) AS RowsKept, max({'l': StartLSN, 's': SeqVal}).l AS LastLSN, max({'l': StartLSN, 's': SeqVal}).s AS LastSeqVal FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY StartLSN, SeqVal, Operation ORDER BY CDCProcessedAt DESC) AS rn FROM order_changes WHERE Operation <> 3 ) WHERE rn = 1)
UNION ALL SELECT 'Order Details' AS TableName, CAST(count(*) AS BIGINT) AS RowsKept, max({'l': StartLSN, 's': SeqVal}).l AS LastLSN, max({'l': StartLSN, 's': SeqVal}).s AS LastSeqVal FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY StartLSN, SeqVal, Operation ORDER BY CDCProcessedAt DESC) AS rn FROM detail_changes WHERE Operation <> 3 ) WHERE rn = 1)
UNION ALL SELECT 'Customers' AS TableName, CAST(count(*) AS BIGINT) AS RowsKept, max({'l': StartLSN, 's': SeqVal}).l AS LastLSN, max({'l': StartLSN, 's': SeqVal}).s AS LastSeqVal FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY StartLSN, SeqVal, Operation ORDER BY CDCProcessedAt DESC) AS rn FROM customer_changes WHERE Operation <> 3 ) WHERE rn = 1)
