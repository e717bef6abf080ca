WITH daily AS (
  SELECT CAST(InvoiceDate AS DATE) AS invoice_date, Country,
         SUM(sales_amount) AS total_sales_amount,
         CAST(SUM(Quantity) AS BIGINT) AS total_quantity,
         COUNT(DISTINCT InvoiceNo) AS transaction_count,
         COUNT(DISTINCT CustomerID) AS unique_customers
  FROM loaded_lines
  WHERE sales_amount > 0
  GROUP BY 1, 2
),
totals AS (
  SELECT Country, round(SUM(total_sales_amount), 2) AS country_total, CAST(SUM(transaction_count) AS BIGINT) AS transactions
  FROM daily GROUP BY Country
)
SELECT CAST(row_number() OVER (ORDER BY country_total DESC, Country) AS INTEGER) AS rank, Country, country_total, transactions
FROM totals
ORDER BY country_total DESC, Country
LIMIT 10
