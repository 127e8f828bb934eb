-- Packages whose charges appear on two or more invoices.
SELECT tracking_number, count(DISTINCT invoice_number) AS invoice_count, min(invoice_date) AS first_invoice_date,
       max(invoice_date) AS last_invoice_date, CAST(sum(net_amount) AS DECIMAL(18, 2)) AS billed_total
FROM charge_lines
WHERE tracking_number IS NOT NULL
GROUP BY tracking_number
HAVING count(DISTINCT invoice_number) >= 2
