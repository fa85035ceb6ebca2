-- Late lines per load file.
SELECT source_file, CAST(count(*) AS BIGINT) AS late_lines, min(invoice_date) AS earliest_invoice_date,
       CAST(max(CAST(loaded_at AS DATE) - CAST(invoice_date AS DATE)) AS INTEGER) AS max_delay_days
FROM invoice_lines
WHERE invoice_date IS NOT NULL AND CAST(loaded_at AS DATE) - CAST(invoice_date AS DATE) > 3
GROUP BY source_file
