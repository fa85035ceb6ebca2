-- One row per distinct combination of the eight source columns.
SELECT DISTINCT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country
FROM invoice_lines
