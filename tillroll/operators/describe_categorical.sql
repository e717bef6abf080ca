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
),
vals AS (
  SELECT 0 AS pos, 'InvoiceNo' AS column_name, n_invoice AS value FROM marked
UNION ALL
  SELECT 1 AS pos, 'StockCode' AS column_name, n_stock AS value FROM marked
UNION ALL
  SELECT 2 AS pos, 'Description' AS column_name, n_description AS value FROM marked
UNION ALL
  SELECT 3 AS pos, 'CustomerID' AS column_name, n_customer AS value FROM marked
UNION ALL
  SELECT 4 AS pos, 'Country' AS column_name, n_country AS value FROM marked
),
counts AS (SELECT pos, column_name, value, COUNT(*) AS cnt FROM vals WHERE value IS NOT NULL GROUP BY ALL),
names AS (SELECT DISTINCT pos, column_name FROM vals),
best AS (
  SELECT pos, column_name, value, cnt,
         row_number() OVER (PARTITION BY column_name ORDER BY cnt DESC, value) AS rk
  FROM counts
)
SELECT names.column_name,
       coalesce((SELECT SUM(cnt) FROM counts c WHERE c.column_name = names.column_name), 0)::BIGINT AS n,
       coalesce((SELECT COUNT(*) FROM counts c WHERE c.column_name = names.column_name), 0)::BIGINT AS n_distinct,
       b.value AS top,
       coalesce(b.cnt, 0)::BIGINT AS freq
FROM names LEFT JOIN best b ON b.column_name = names.column_name AND b.rk = 1
ORDER BY names.pos
