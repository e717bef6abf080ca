WITH period AS (SELECT * FROM sheet_rows
  WHERE InvoiceDate IS NOT NULL
    AND InvoiceDate >= TIMESTAMP '2010-12-01 00:00:00'
    AND InvoiceDate <= TIMESTAMP '2011-02-28 00:00:00')
SELECT DISTINCT Country
FROM period
ORDER BY Country NULLS LAST
