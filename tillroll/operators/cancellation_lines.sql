SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country, source_file
FROM invoice_lines
WHERE coalesce(starts_with(InvoiceNo, 'C'), false)
