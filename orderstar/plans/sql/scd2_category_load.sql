-- Initial category history: every category at version 1.
SELECT CAST(row_number() OVER (ORDER BY CategoryID) AS BIGINT) AS CategoryKey, CAST(CategoryID AS BIGINT) AS CategoryAlternateKey, CategoryName, Description, TIMESTAMP '2025-01-01 22:00:00' AS StartDate, CAST(NULL AS TIMESTAMP) AS EndDate, 1 AS IsCurrent, CAST(1 AS BIGINT) AS Version FROM categories
