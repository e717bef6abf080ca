SELECT invoice_date, CAST(SUM(copies) AS BIGINT) AS n_rows, COUNT(*) AS n_distinct,
       CAST(SUM(copies) AS BIGINT) - COUNT(*) AS n_surplus
FROM (SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country, sales_amount, invoice_date,
             COUNT(*) AS copies
      FROM loaded_lines GROUP BY ALL) t
GROUP BY invoice_date
ORDER BY invoice_date
