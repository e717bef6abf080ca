-- Cancelled items with the customer's latest earlier purchase of the same product.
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
items AS (
  SELECT n_invoice AS invoice, n_stock AS stock, CAST(CAST(trunc(CAST(n_customer AS DOUBLE)) AS BIGINT) AS VARCHAR) AS customer,
         ts, cancelled, CAST(sum(qty) AS BIGINT) AS quantity
  FROM parsed
  WHERE qty IS NOT NULL AND price IS NOT NULL AND ts IS NOT NULL AND (cancelled OR (n_invoice IS NOT NULL AND qty > 0))
  GROUP BY ALL
),
matched AS (
  SELECT c.*, s.invoice AS purchase_invoice, s.ts AS purchased_at, s.quantity AS quantity_purchased,
         row_number() OVER (PARTITION BY c.invoice, c.stock, c.customer, c.ts ORDER BY s.ts DESC NULLS LAST, s.invoice) AS place
  FROM items c LEFT JOIN items s ON s.stock = c.stock AND s.customer = c.customer AND s.ts < c.ts AND NOT s.cancelled
  WHERE c.cancelled
)
SELECT invoice AS InvoiceNo, stock AS StockCode, customer AS CustomerID, ts AS cancelled_at, -quantity AS quantity_cancelled,
       purchase_invoice, purchased_at, quantity_purchased
FROM matched WHERE place = 1
