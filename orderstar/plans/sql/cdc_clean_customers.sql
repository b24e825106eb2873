-- Customer changes without before-images, latest copy of each change.
SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY StartLSN, SeqVal, Operation ORDER BY CDCProcessedAt DESC) AS rn FROM customer_changes WHERE Operation <> 3 ) WHERE rn = 1
