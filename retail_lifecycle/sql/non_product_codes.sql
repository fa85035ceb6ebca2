-- Non-product codes: lines, net value, customers.
SELECT stock_code, CAST(count(*) AS BIGINT) AS lines,
       CAST(coalesce(sum(quantity * price), 0) AS DECIMAL(20,2)) AS net_value,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM invoice_lines
WHERE stock_code IS NOT NULL AND NOT regexp_matches(stock_code, '^[0-9]')
GROUP BY stock_code
