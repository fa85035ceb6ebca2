-- Typed rows of usable sheets; rows with a cell that cannot be typed are left out.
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
), text AS (
  SELECT r.file_name, r.sheet_name, r.row_no,
         nullif(r.cells[h.pos_invoice + 1], '') AS invoice,
         nullif(r.cells[h.pos_stock_code + 1], '') AS stock_code,
         nullif(r.cells[h.pos_description + 1], '') AS description,
         nullif(r.cells[h.pos_quantity + 1], '') AS quantity,
         nullif(r.cells[h.pos_invoice_date + 1], '') AS invoice_date,
         nullif(r.cells[h.pos_price + 1], '') AS price,
         nullif(r.cells[h.pos_customer_id + 1], '') AS customer_id,
         nullif(r.cells[h.pos_country + 1], '') AS country
  FROM rows r JOIN headers h USING (file_name, sheet_name)
  WHERE r.row_no > 1 AND h.missing_columns = 0
), num AS (
  SELECT *,
         CASE WHEN regexp_full_match(quantity, '\s*[+-]?([0-9]+)(\.[0-9]*)?\s*') THEN TRY_CAST(trim(quantity) AS DECIMAL(38,10)) END AS q_num,
         CASE WHEN regexp_full_match(customer_id, '\s*[+-]?([0-9]+)(\.[0-9]*)?\s*') THEN TRY_CAST(trim(customer_id) AS DECIMAL(38,10)) END AS c_num,
         CASE WHEN regexp_full_match(price, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN round(TRY_CAST(trim(price) AS DECIMAL(38,10)), 2) END AS p_num,
         CASE WHEN regexp_full_match(invoice_date, '\s*[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\s*') THEN TRY_CAST(trim(invoice_date) AS TIMESTAMP)
              WHEN regexp_full_match(invoice_date, '\s*([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') AND TRY_CAST(trim(invoice_date) AS DECIMAL(20,10)) < 2958466
              THEN TIMESTAMP '1899-12-30 00:00:00' + to_seconds(CAST(round(TRY_CAST(trim(invoice_date) AS DECIMAL(20,10)) * 86400) AS BIGINT)) END AS d_val
  FROM text
), typed AS (
  SELECT *,
         CASE WHEN q_num = floor(q_num) AND q_num BETWEEN -2147483648 AND 2147483647 THEN CAST(q_num AS INTEGER) END AS q_val,
         CASE WHEN c_num = floor(c_num) AND c_num BETWEEN -2147483648 AND 2147483647 THEN CAST(c_num AS INTEGER) END AS c_val,
         CASE WHEN abs(p_num) < 10000000000 THEN CAST(p_num AS DECIMAL(12,2)) END AS p_val
  FROM num
), judged AS (
  SELECT *,
         CASE WHEN length(invoice) > 20 THEN 'invoice'
              WHEN length(stock_code) > 20 THEN 'stock_code'
              WHEN quantity IS NOT NULL AND q_val IS NULL THEN 'quantity'
              WHEN invoice_date IS NOT NULL AND d_val IS NULL THEN 'invoice_date'
              WHEN price IS NOT NULL AND p_val IS NULL THEN 'price'
              WHEN customer_id IS NOT NULL AND c_val IS NULL THEN 'customer_id'
              WHEN length(country) > 50 THEN 'country' END AS bad_column
  FROM typed
)
SELECT file_name, sheet_name, row_no, invoice, stock_code, description, q_val AS quantity, d_val AS invoice_date,
       p_val AS price, c_val AS customer_id, country
FROM judged WHERE bad_column IS NULL
