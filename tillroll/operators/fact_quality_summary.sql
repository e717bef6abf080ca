SELECT CAST(MIN(InvoiceDate) AS DATE) AS first_date,
       CAST(MAX(InvoiceDate) AS DATE) AS last_date,
       COUNT(DISTINCT invoice_date) AS n_days,
       COUNT(DISTINCT invoice_date) FILTER (WHERE dayofweek(invoice_date) IN (0, 6)) AS n_weekend_days,
       COUNT(*) AS n_rows,
       CASE WHEN COUNT(*) > 0 THEN COUNT(*) FILTER (WHERE CustomerID IS NULL) / COUNT(*) END AS customer_missing_rate,
       CASE WHEN COUNT(*) > 0 THEN COUNT(*) FILTER (WHERE Description IS NULL) / COUNT(*) END AS description_missing_rate,
       COUNT(*) FILTER (WHERE Quantity < 0) AS n_quantity_negative,
       COUNT(*) FILTER (WHERE UnitPrice <= 0) AS n_price_nonpositive,
       COUNT(*) FILTER (WHERE sales_amount <= 0) AS n_sales_nonpositive,
       COUNT(*) FILTER (WHERE NOT coalesce(regexp_matches(InvoiceNo, '^[0-9]'), false)) AS n_prefixed
FROM loaded_lines
