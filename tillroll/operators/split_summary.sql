WITH period AS (SELECT * FROM sheet_rows
  WHERE InvoiceDate IS NOT NULL
    AND InvoiceDate >= TIMESTAMP '2010-12-01 00:00:00'
    AND InvoiceDate <= TIMESTAMP '2011-02-28 00:00:00')
SELECT (SELECT COUNT(*) FROM sheet_rows WHERE InvoiceDate IS NOT NULL) AS rows_loaded,
       COUNT(*) AS rows_in_period,
       MIN(CAST(InvoiceDate AS DATE)) AS first_date,
       MAX(CAST(InvoiceDate AS DATE)) AS last_date,
       COUNT(DISTINCT CAST(InvoiceDate AS DATE)) AS n_days,
       COUNT(DISTINCT struct_pack(s := CAST(StockCode AS VARCHAR), d := Description)) AS n_products,
       COUNT(DISTINCT Country) AS n_countries
FROM period
