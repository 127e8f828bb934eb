-- One summary row per carrier invoice.
SELECT account_number, invoice_number, min(invoice_date) AS invoice_date, count(*) AS line_count,
       count(DISTINCT tracking_number) AS package_count, CAST(sum(net_amount) AS DECIMAL(18, 2)) AS net_total,
       CAST(coalesce(sum(net_amount) FILTER (WHERE net_amount < 0), 0) AS DECIMAL(18, 2)) AS credit_total,
       min(transaction_date) AS first_transaction_date, max(transaction_date) AS last_transaction_date
FROM charge_lines
GROUP BY account_number, invoice_number
