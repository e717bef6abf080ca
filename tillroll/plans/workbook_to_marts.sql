WITH period AS (SELECT * FROM sheet_rows
  WHERE InvoiceDate IS NOT NULL
    AND InvoiceDate >= TIMESTAMP '2010-12-01 00:00:00'
    AND InvoiceDate <= TIMESTAMP '2011-02-28 00:00:00'),
facts AS (
  SELECT InvoiceNo, Country, CAST(InvoiceDate AS DATE) AS invoice_date, Quantity, Quantity * UnitPrice AS sales_amount,
         CAST(CAST(trunc(CustomerID) AS BIGINT) AS VARCHAR) AS CustomerID
  FROM period
  WHERE NOT coalesce(starts_with(InvoiceNo, 'C'), false) AND Quantity IS NOT NULL AND UnitPrice IS NOT NULL
)
SELECT invoice_date, Country,
       SUM(sales_amount) AS total_sales_amount, CAST(SUM(Quantity) AS BIGINT) AS total_quantity,
       COUNT(DISTINCT InvoiceNo) AS transaction_count, COUNT(DISTINCT CustomerID) AS unique_customers
FROM facts WHERE sales_amount > 0
GROUP BY 1, 2
