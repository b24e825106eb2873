-- Header changes cleaned half hour by half hour with a moving checkpoint.
WITH r AS (
  SELECT *, CAST(date_trunc('hour', CDCProcessedAt) + CASE WHEN minute(CDCProcessedAt) >= 30 THEN INTERVAL 30 MINUTE ELSE INTERVAL 0 MINUTE END AS TIMESTAMP) AS BatchStart
  FROM order_changes),
per AS (SELECT BatchStart, max({'l': StartLSN, 's': SeqVal}) AS top FROM r WHERE Operation <> 3 GROUP BY 1),
ck AS (SELECT BatchStart, max(top) OVER (ORDER BY BatchStart ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS c FROM per),
k AS (SELECT r.* FROM r LEFT JOIN ck ON r.BatchStart = ck.BatchStart
      WHERE r.Operation <> 3 AND (ck.c IS NULL OR {'l': r.StartLSN, 's': r.SeqVal} > ck.c))
SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY StartLSN, SeqVal, Operation ORDER BY CDCProcessedAt DESC) AS rn FROM k) WHERE rn = 1
