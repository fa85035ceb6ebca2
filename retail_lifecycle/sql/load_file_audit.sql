-- Audit of each loaded export file.
SELECT source_file,
       CAST(count(*) AS BIGINT) AS row_count,
       CAST((SELECT count(*) FROM (SELECT DISTINCT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country
                                   FROM invoice_lines i2 WHERE i2.source_file = i.source_file) d) AS BIGINT) AS distinct_rows,
       CAST(count(DISTINCT loaded_at) AS BIGINT) AS loads,
       min(loaded_at) AS first_loaded_at,
       CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS missing_customer,
       min(invoice_date) AS min_invoice_date,
       max(invoice_date) AS max_invoice_date
FROM invoice_lines i
GROUP BY source_file
