-- Customers of each month of first purchase who buy in later months.
WITH purchases AS (
  SELECT trunc(CustomerID) AS customer, CAST(date_trunc('month', InvoiceDate) AS DATE) AS month
  FROM sheet_rows
  WHERE InvoiceDate IS NOT NULL AND CustomerID IS NOT NULL AND NOT isnan(CustomerID) AND NOT isnan(UnitPrice)
    AND Quantity * UnitPrice > 0 AND NOT coalesce(starts_with(InvoiceNo, 'C'), false)
),
cohorts AS (SELECT customer, min(month) AS cohort_month FROM purchases GROUP BY customer),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month),
active AS (
  SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, count(DISTINCT customer) AS active_customers
  FROM purchases JOIN cohorts USING (customer) GROUP BY ALL
)
SELECT cohort_month, months_since, active_customers, cohort_size, active_customers / cohort_size AS retention
FROM active JOIN sizes USING (cohort_month)
