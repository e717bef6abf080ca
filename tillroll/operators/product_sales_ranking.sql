-- Stock codes by sales, under their most frequent description.
WITH sales AS (SELECT * FROM loaded_lines WHERE sales_amount > 0),
names AS (
  SELECT StockCode, Description, row_number() OVER (PARTITION BY StockCode ORDER BY count(*) DESC, Description) AS place
  FROM sales WHERE Description IS NOT NULL GROUP BY StockCode, Description
),
totals AS (
  SELECT StockCode, round(sum(CAST(sales_amount AS DECIMAL(28,10))), 2) AS total_sales,
         CAST(sum(Quantity) AS BIGINT) AS total_quantity, count(DISTINCT InvoiceNo) AS transaction_count
  FROM sales GROUP BY StockCode
)
SELECT t.StockCode, n.Description AS product_name, CAST(total_sales AS DOUBLE) AS total_sales, total_quantity, transaction_count,
       row_number() OVER ranked AS sales_rank,
       CAST(sum(total_sales) OVER ranked AS DOUBLE) / nullif(CAST(sum(total_sales) OVER () AS DOUBLE), 0) AS cumulative_share
FROM totals t LEFT JOIN names n ON n.StockCode IS NOT DISTINCT FROM t.StockCode AND n.place = 1
WINDOW ranked AS (ORDER BY total_sales DESC, t.StockCode)
