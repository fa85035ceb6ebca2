-- Raw lines occurring more than once.
SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country,
       CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT source_file) AS BIGINT) AS files,
       CAST(count(DISTINCT (source_file, loaded_at)) AS BIGINT) AS loads
FROM invoice_lines
GROUP BY ALL
HAVING count(*) > 1
