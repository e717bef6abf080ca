WITH period AS (SELECT * FROM sheet_rows
  WHERE InvoiceDate IS NOT NULL
    AND InvoiceDate >= TIMESTAMP '2010-12-01 00:00:00'
    AND InvoiceDate <= TIMESTAMP '2011-02-28 00:00:00'),
sheet AS (SELECT CAST(InvoiceDate AS DATE) AS invoice_date, COUNT(*) AS sheet_count FROM period GROUP BY 1),
landed AS (
  SELECT CAST(try_strptime(substr(source_file, 31, 10), '%Y-%m-%d') AS DATE) AS invoice_date, COUNT(*) AS landed_count
  FROM invoice_lines
  WHERE regexp_full_match(source_file, 'raw/transactions/transactions_[0-9]{4}-[0-9]{2}-[0-9]{2}\.csv')
  GROUP BY 1
)
SELECT coalesce(sheet.invoice_date, landed.invoice_date) AS invoice_date,
       coalesce(sheet_count, 0) AS sheet_count, coalesce(landed_count, 0) AS landed_count,
       coalesce(landed_count, 0) - coalesce(sheet_count, 0) AS diff
FROM sheet FULL OUTER JOIN landed ON sheet.invoice_date = landed.invoice_date
WHERE coalesce(sheet.invoice_date, landed.invoice_date) IS NOT NULL
ORDER BY 1
