SELECT dayname(InvoiceDate) AS day_of_week,
       CAST(dayofweek(InvoiceDate) + 1 AS BIGINT) AS day_num,
       SUM(sales_amount) AS total_sales_amount,
       COUNT(DISTINCT InvoiceNo) AS transaction_count
FROM loaded_lines
WHERE sales_amount > 0
GROUP BY 1, 2
ORDER BY day_num
