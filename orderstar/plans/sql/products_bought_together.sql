-- The five products that share the largest part of their orders with each product.
WITH lines AS (
  SELECT DISTINCT OrderID, ProductID FROM order_details WHERE OrderID IN (SELECT OrderID FROM order_headers)
), held AS (SELECT ProductID, count(*) AS n FROM lines GROUP BY ALL),
pairs AS (
  SELECT a.ProductID, b.ProductID AS OtherProductID, count(*) AS Orders
  FROM lines a JOIN lines b ON a.OrderID = b.OrderID AND a.ProductID <> b.ProductID GROUP BY ALL
), shares AS (
  SELECT p.*, p.Orders / (x.n + y.n - p.Orders) AS Share
  FROM pairs p JOIN held x ON x.ProductID = p.ProductID JOIN held y ON y.ProductID = p.OtherProductID
)
SELECT ProductID, CAST(row_number() OVER (PARTITION BY ProductID ORDER BY Share DESC, Orders DESC, OtherProductID) AS INTEGER) AS Rank,
       OtherProductID, Orders, Share
FROM shares QUALIFY Rank <= 5
