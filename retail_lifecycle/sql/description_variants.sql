-- Stock codes with several descriptions and the canonical one.
WITH t AS (
  SELECT stock_code, description, count(*) AS n FROM invoice_lines
  WHERE stock_code IS NOT NULL AND description IS NOT NULL GROUP BY stock_code, description
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY n DESC, description) AS r,
         count(*) OVER (PARTITION BY stock_code) AS variants
  FROM t
)
SELECT stock_code, CAST(variants AS BIGINT) AS variants, description AS canonical_description, CAST(n AS BIGINT) AS canonical_rows
FROM ranked WHERE r = 1 AND variants >= 2
