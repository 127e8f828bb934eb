-- Airbills billed on two or more express invoice rows.
SELECT airbill, count(*) AS row_count, count(DISTINCT invoice_no) AS invoice_count,
       min(invoice_date) AS first_invoice_date, max(invoice_date) AS last_invoice_date,
       CAST(sum(shipment_total) AS DECIMAL(18, 2)) AS billed_total,
       CAST(sum(shipment_total) - arg_min(shipment_total, invoice_row) AS DECIMAL(18, 2)) AS overcharge
FROM express_invoice
WHERE airbill IS NOT NULL
GROUP BY airbill
HAVING count(*) >= 2
