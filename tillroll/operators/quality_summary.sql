-- Landed lines with missing-value tokens nulled, numbers and times parsed,
-- and the first reason cleaning drops a line.
WITH missing(token) AS (VALUES (''), ('NA'), ('N/A'), ('n/a'), ('NULL'), ('null'), ('NaN'), ('nan'), ('-NaN'), ('-nan'), ('None'), ('<NA>'), ('#N/A'), ('#NA'), ('#N/A N/A'), ('1.#IND'), ('-1.#IND'), ('1.#QNAN'), ('-1.#QNAN')),
nulled AS (
  SELECT *,
    CASE WHEN InvoiceNo IN (SELECT token FROM missing) THEN NULL ELSE InvoiceNo END AS n_invoice,
    CASE WHEN StockCode IN (SELECT token FROM missing) THEN NULL ELSE StockCode END AS n_stock,
    CASE WHEN Description IN (SELECT token FROM missing) THEN NULL ELSE Description END AS n_description,
    CASE WHEN Quantity IN (SELECT token FROM missing) THEN NULL ELSE Quantity END AS n_quantity,
    CASE WHEN InvoiceDate IN (SELECT token FROM missing) THEN NULL ELSE InvoiceDate END AS n_date,
    CASE WHEN UnitPrice IN (SELECT token FROM missing) THEN NULL ELSE UnitPrice END AS n_price,
    CASE WHEN CustomerID IN (SELECT token FROM missing) THEN NULL ELSE CustomerID END AS n_customer,
    CASE WHEN Country IN (SELECT token FROM missing) THEN NULL ELSE Country END AS n_country
  FROM invoice_lines
),
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(n_quantity, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(n_quantity AS DOUBLE) END AS qty,
    CASE WHEN regexp_full_match(n_price, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(n_price AS DOUBLE) END AS price,
    CASE WHEN regexp_full_match(n_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
         THEN coalesce(try_strptime(n_date, '%Y-%m-%d %H:%M:%S'), try_strptime(n_date, '%Y-%m-%d')) END AS ts,
    coalesce(starts_with(n_invoice, 'C'), false) AS cancelled,
    coalesce(starts_with(InvoiceNo, 'C'), false) AS raw_cancelled
  FROM nulled
),
marked AS (
  SELECT *,
    CASE WHEN cancelled THEN 'cancellation'
         WHEN qty IS NULL THEN 'bad_quantity'
         WHEN price IS NULL THEN 'bad_price'
         WHEN ts IS NULL THEN 'bad_date' END AS reason
  FROM parsed
)
SELECT MIN(CAST(ts AS DATE)) AS first_date,
       MAX(CAST(ts AS DATE)) AS last_date,
       COUNT(DISTINCT CAST(ts AS DATE)) AS n_days,
       COUNT(DISTINCT CAST(ts AS DATE)) FILTER (WHERE dayofweek(ts) IN (0, 6)) AS n_weekend_days,
       COUNT(*) AS n_rows,
       CAST(8 AS INTEGER) AS n_columns,
       CASE WHEN COUNT(*) > 0 THEN COUNT(*) FILTER (WHERE n_customer IS NULL) / COUNT(*) END AS customer_missing_rate,
       CASE WHEN COUNT(*) > 0 THEN greatest(COUNT(*) FILTER (WHERE n_invoice IS NULL) / COUNT(*), COUNT(*) FILTER (WHERE n_stock IS NULL) / COUNT(*), COUNT(*) FILTER (WHERE n_description IS NULL) / COUNT(*), COUNT(*) FILTER (WHERE n_quantity IS NULL) / COUNT(*), COUNT(*) FILTER (WHERE n_date IS NULL) / COUNT(*), COUNT(*) FILTER (WHERE n_price IS NULL) / COUNT(*), COUNT(*) FILTER (WHERE n_country IS NULL) / COUNT(*)) END AS max_other_missing_rate,
       COUNT(*) FILTER (WHERE qty < 0) AS n_quantity_negative,
       COUNT(*) FILTER (WHERE price <= 0) AS n_price_nonpositive,
       COUNT(*) FILTER (WHERE raw_cancelled) AS n_cancellations
FROM marked
