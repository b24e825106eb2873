-- Greatest StartLSN over the three raw feeds.
SELECT max(StartLSN) AS HighLSN FROM (SELECT StartLSN FROM order_changes UNION ALL SELECT StartLSN FROM detail_changes UNION ALL SELECT StartLSN FROM customer_changes)
