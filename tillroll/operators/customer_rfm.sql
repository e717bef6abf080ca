-- Recency, frequency and value of each known customer, each scored from 1 to 5.
WITH customers AS (
  SELECT CustomerID, max(invoice_date) AS last_purchase, count(DISTINCT InvoiceNo) AS frequency,
         CAST(round(sum(CAST(sales_amount AS DECIMAL(28,10))), 2) AS DOUBLE) AS monetary
  FROM loaded_lines WHERE sales_amount > 0 AND CustomerID IS NOT NULL GROUP BY CustomerID
),
figures AS (
  SELECT *, CAST(date_diff('day', last_purchase, max(last_purchase) OVER ()) AS INTEGER) AS recency_days, count(*) OVER () AS n
  FROM customers
)
SELECT CustomerID, last_purchase, recency_days, frequency, monetary,
       CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // n AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // n AS INTEGER) AS monetary_score
FROM figures
