SELECT path,
       CASE WHEN CASE WHEN regexp_full_match(path, 'raw/transactions/transactions_[0-9]{4}-[0-9]{2}-[0-9]{2}\.csv') THEN CAST(try_strptime(substr(path, 31, 10), '%Y-%m-%d') AS DATE) END IS NOT NULL THEN 'daily'
            WHEN path IN ('raw/products.csv', 'raw/countries.csv') THEN 'master'
            ELSE 'other' END AS kind,
       CASE WHEN regexp_full_match(path, 'raw/transactions/transactions_[0-9]{4}-[0-9]{2}-[0-9]{2}\.csv') THEN CAST(try_strptime(substr(path, 31, 10), '%Y-%m-%d') AS DATE) END AS file_date,
       size_bytes
FROM landing_listing
ORDER BY path
