-- Per sheet: position of each of the eight columns, missing and extra counts.
WITH rows AS (
  SELECT DISTINCT ON (file_name, sheet_name, row_no) file_name, sheet_name, row_no, cells FROM sheet_rows
), sheets AS (
  SELECT DISTINCT file_name, sheet_name FROM rows
), cells AS (
  SELECT file_name, sheet_name, unnest(range(len(cells))) AS pos, unnest(cells) AS cell FROM rows WHERE row_no = 1
), mapped AS (
  SELECT c.file_name, c.sheet_name, c.pos,
         CASE WHEN k.key IN ('invoice', 'stock_code', 'description', 'quantity', 'invoice_date', 'price', 'customer_id', 'country')
              THEN k.key ELSE a.column_name END AS column_name
  FROM (SELECT *, lower(replace(regexp_replace(cell, '^\s+|\s+$', '', 'g'), ' ', '')) AS key FROM cells) k
  JOIN cells c USING (file_name, sheet_name, pos)
  LEFT JOIN header_aliases a ON a.alias = k.key
), positions AS (
  SELECT s.file_name, s.sheet_name,
         CAST(min(pos) FILTER (WHERE column_name = 'invoice') AS INTEGER) AS pos_invoice,
         CAST(min(pos) FILTER (WHERE column_name = 'stock_code') AS INTEGER) AS pos_stock_code,
         CAST(min(pos) FILTER (WHERE column_name = 'description') AS INTEGER) AS pos_description,
         CAST(min(pos) FILTER (WHERE column_name = 'quantity') AS INTEGER) AS pos_quantity,
         CAST(min(pos) FILTER (WHERE column_name = 'invoice_date') AS INTEGER) AS pos_invoice_date,
         CAST(min(pos) FILTER (WHERE column_name = 'price') AS INTEGER) AS pos_price,
         CAST(min(pos) FILTER (WHERE column_name = 'customer_id') AS INTEGER) AS pos_customer_id,
         CAST(min(pos) FILTER (WHERE column_name = 'country') AS INTEGER) AS pos_country,
         CAST(count(m.pos) FILTER (WHERE m.column_name IS NULL) AS INTEGER) AS extra_columns
  FROM sheets s LEFT JOIN mapped m USING (file_name, sheet_name)
  GROUP BY s.file_name, s.sheet_name
), headers AS (
  SELECT file_name, sheet_name, pos_invoice, pos_stock_code, pos_description, pos_quantity, pos_invoice_date,
         pos_price, pos_customer_id, pos_country,
         CAST((pos_invoice IS NULL)::INT + (pos_stock_code IS NULL)::INT + (pos_description IS NULL)::INT
              + (pos_quantity IS NULL)::INT + (pos_invoice_date IS NULL)::INT + (pos_price IS NULL)::INT
              + (pos_customer_id IS NULL)::INT + (pos_country IS NULL)::INT AS INTEGER) AS missing_columns,
         extra_columns
  FROM positions
)
SELECT * FROM headers
