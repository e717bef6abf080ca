SELECT CAST(InvoiceDate AS DATE) AS invoice_date, Country,
         SUM(sales_amount) AS total_sales_amount,
         CAST(SUM(Quantity) AS BIGINT) AS total_quantity,
         COUNT(DISTINCT InvoiceNo) AS transaction_count,
         COUNT(DISTINCT CustomerID) AS unique_customers
  FROM loaded_lines
  WHERE sales_amount > 0
  GROUP BY 1, 2
ORDER BY invoice_date, total_sales_amount DESC
