SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country, source_file, COUNT(*) AS copies
FROM invoice_lines
GROUP BY ALL
HAVING COUNT(*) >= 2
