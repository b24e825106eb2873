-- Stable dense customer keys ranked by first night seen, then id.
WITH f AS (SELECT CustomerID, min(SnapshotAt) AS FirstSeenAt FROM customer_snapshots GROUP BY 1)
SELECT CustomerID, CAST(row_number() OVER (ORDER BY FirstSeenAt, CustomerID) AS BIGINT) AS CustomerKey, FirstSeenAt FROM f
