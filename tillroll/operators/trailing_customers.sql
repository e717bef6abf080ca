WITH sales AS (
  SELECT DISTINCT invoice_date AS d, Country, InvoiceNo, CustomerID FROM loaded_lines WHERE sales_amount > 0
),
calendar AS (
  SELECT CAST(unnest(generate_series((SELECT min(d) FROM sales), (SELECT max(d) FROM sales), INTERVAL 1 DAY)) AS DATE) AS date
),
windows AS (
  SELECT date, d, Country, InvoiceNo, CustomerID, false AS overall FROM calendar JOIN sales ON d BETWEEN date - 27 AND date
  UNION ALL
  SELECT date, d, NULL, InvoiceNo, CustomerID, true FROM calendar JOIN sales ON d BETWEEN date - 27 AND date
)
SELECT date, Country,
       count(DISTINCT CustomerID) FILTER (WHERE d > date - 7) AS customers_7d, count(DISTINCT CustomerID) AS customers_28d,
       count(DISTINCT InvoiceNo) FILTER (WHERE d > date - 7) AS invoices_7d, count(DISTINCT InvoiceNo) AS invoices_28d
FROM windows
GROUP BY date, Country, overall
