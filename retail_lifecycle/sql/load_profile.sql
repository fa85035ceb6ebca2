-- One-row profile of the raw lines.
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS missing_customer,
       CASE WHEN (count(*)) = 0 THEN NULL ELSE CAST(CAST(sign(CAST(count(*) FILTER (WHERE customer_id IS NULL) AS HUGEINT)) * ((2 * abs(1000 * CAST(count(*) FILTER (WHERE customer_id IS NULL) AS HUGEINT)) + abs(CAST(count(*) AS HUGEINT))) // (2 * abs(CAST(count(*) AS HUGEINT)))) * sign(CAST(count(*) AS HUGEINT)) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(12,1)) END AS missing_customer_pct,
       CAST(count(*) FILTER (WHERE invoice LIKE 'C%') AS BIGINT) AS cancellation_lines
FROM invoice_lines
