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
  SELECT 1 AS position, 'InvoiceNo' AS column_name,
    CASE WHEN COUNT(n_invoice) = 0 THEN 'string'
         WHEN bool_and(regexp_full_match(n_invoice, '[+-]?[0-9]+')) FILTER (WHERE n_invoice IS NOT NULL) THEN 'bigint'
         WHEN bool_and(regexp_full_match(n_invoice, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) FILTER (WHERE n_invoice IS NOT NULL) THEN 'double'
         WHEN bool_and(regexp_full_match(n_invoice, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                       AND coalesce(try_strptime(n_invoice, '%Y-%m-%d %H:%M:%S'), try_strptime(n_invoice, '%Y-%m-%d')) IS NOT NULL)
                       FILTER (WHERE n_invoice IS NOT NULL) THEN 'timestamp'
         ELSE 'string' END AS inferred_type
  FROM marked
UNION ALL
  SELECT 2 AS position, 'StockCode' AS column_name,
    CASE WHEN COUNT(n_stock) = 0 THEN 'string'
         WHEN bool_and(regexp_full_match(n_stock, '[+-]?[0-9]+')) FILTER (WHERE n_stock IS NOT NULL) THEN 'bigint'
         WHEN bool_and(regexp_full_match(n_stock, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) FILTER (WHERE n_stock IS NOT NULL) THEN 'double'
         WHEN bool_and(regexp_full_match(n_stock, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                       AND coalesce(try_strptime(n_stock, '%Y-%m-%d %H:%M:%S'), try_strptime(n_stock, '%Y-%m-%d')) IS NOT NULL)
                       FILTER (WHERE n_stock IS NOT NULL) THEN 'timestamp'
         ELSE 'string' END AS inferred_type
  FROM marked
UNION ALL
  SELECT 3 AS position, 'Description' AS column_name,
    CASE WHEN COUNT(n_description) = 0 THEN 'string'
         WHEN bool_and(regexp_full_match(n_description, '[+-]?[0-9]+')) FILTER (WHERE n_description IS NOT NULL) THEN 'bigint'
         WHEN bool_and(regexp_full_match(n_description, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) FILTER (WHERE n_description IS NOT NULL) THEN 'double'
         WHEN bool_and(regexp_full_match(n_description, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                       AND coalesce(try_strptime(n_description, '%Y-%m-%d %H:%M:%S'), try_strptime(n_description, '%Y-%m-%d')) IS NOT NULL)
                       FILTER (WHERE n_description IS NOT NULL) THEN 'timestamp'
         ELSE 'string' END AS inferred_type
  FROM marked
UNION ALL
  SELECT 4 AS position, 'Quantity' AS column_name,
    CASE WHEN COUNT(n_quantity) = 0 THEN 'string'
         WHEN bool_and(regexp_full_match(n_quantity, '[+-]?[0-9]+')) FILTER (WHERE n_quantity IS NOT NULL) THEN 'bigint'
         WHEN bool_and(regexp_full_match(n_quantity, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) FILTER (WHERE n_quantity IS NOT NULL) THEN 'double'
         WHEN bool_and(regexp_full_match(n_quantity, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                       AND coalesce(try_strptime(n_quantity, '%Y-%m-%d %H:%M:%S'), try_strptime(n_quantity, '%Y-%m-%d')) IS NOT NULL)
                       FILTER (WHERE n_quantity IS NOT NULL) THEN 'timestamp'
         ELSE 'string' END AS inferred_type
  FROM marked
UNION ALL
  SELECT 5 AS position, 'InvoiceDate' AS column_name,
    CASE WHEN COUNT(n_date) = 0 THEN 'string'
         WHEN bool_and(regexp_full_match(n_date, '[+-]?[0-9]+')) FILTER (WHERE n_date IS NOT NULL) THEN 'bigint'
         WHEN bool_and(regexp_full_match(n_date, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) FILTER (WHERE n_date IS NOT NULL) THEN 'double'
         WHEN bool_and(regexp_full_match(n_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                       AND coalesce(try_strptime(n_date, '%Y-%m-%d %H:%M:%S'), try_strptime(n_date, '%Y-%m-%d')) IS NOT NULL)
                       FILTER (WHERE n_date IS NOT NULL) THEN 'timestamp'
         ELSE 'string' END AS inferred_type
  FROM marked
UNION ALL
  SELECT 6 AS position, 'UnitPrice' AS column_name,
    CASE WHEN COUNT(n_price) = 0 THEN 'string'
         WHEN bool_and(regexp_full_match(n_price, '[+-]?[0-9]+')) FILTER (WHERE n_price IS NOT NULL) THEN 'bigint'
         WHEN bool_and(regexp_full_match(n_price, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) FILTER (WHERE n_price IS NOT NULL) THEN 'double'
         WHEN bool_and(regexp_full_match(n_price, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                       AND coalesce(try_strptime(n_price, '%Y-%m-%d %H:%M:%S'), try_strptime(n_price, '%Y-%m-%d')) IS NOT NULL)
                       FILTER (WHERE n_price IS NOT NULL) THEN 'timestamp'
         ELSE 'string' END AS inferred_type
  FROM marked
UNION ALL
  SELECT 7 AS position, 'CustomerID' AS column_name,
    CASE WHEN COUNT(n_customer) = 0 THEN 'string'
         WHEN bool_and(regexp_full_match(n_customer, '[+-]?[0-9]+')) FILTER (WHERE n_customer IS NOT NULL) THEN 'bigint'
         WHEN bool_and(regexp_full_match(n_customer, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) FILTER (WHERE n_customer IS NOT NULL) THEN 'double'
         WHEN bool_and(regexp_full_match(n_customer, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                       AND coalesce(try_strptime(n_customer, '%Y-%m-%d %H:%M:%S'), try_strptime(n_customer, '%Y-%m-%d')) IS NOT NULL)
                       FILTER (WHERE n_customer IS NOT NULL) THEN 'timestamp'
         ELSE 'string' END AS inferred_type
  FROM marked
UNION ALL
  SELECT 8 AS position, 'Country' AS column_name,
    CASE WHEN COUNT(n_country) = 0 THEN 'string'
         WHEN bool_and(regexp_full_match(n_country, '[+-]?[0-9]+')) FILTER (WHERE n_country IS NOT NULL) THEN 'bigint'
         WHEN bool_and(regexp_full_match(n_country, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) FILTER (WHERE n_country IS NOT NULL) THEN 'double'
         WHEN bool_and(regexp_full_match(n_country, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                       AND coalesce(try_strptime(n_country, '%Y-%m-%d %H:%M:%S'), try_strptime(n_country, '%Y-%m-%d')) IS NOT NULL)
                       FILTER (WHERE n_country IS NOT NULL) THEN 'timestamp'
         ELSE 'string' END AS inferred_type
  FROM marked
