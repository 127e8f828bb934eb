-- Express orders whose billed total differs from the recorded fee, or without a record.
WITH orders AS (
    SELECT shipper_reference, sum(shipment_total) AS combined, min(invoice_row) AS first_row
    FROM express_invoice WHERE shipper_reference IS NOT NULL GROUP BY shipper_reference
),
fees AS (
    SELECT order_number, carrier_fee FROM (
        SELECT *, row_number() OVER (PARTITION BY order_number ORDER BY shipment_id, exported_at, carrier_fee NULLS FIRST,
                                                   order_number NULLS FIRST, tracking_number NULLS FIRST) AS rn
        FROM shipment_records WHERE order_number IS NOT NULL)
    WHERE rn = 1
),
report AS (
    SELECT e.invoice_row, e.invoice_no, e.airbill, e.shipper_reference, e.shipment_total,
           CAST(CASE WHEN e.invoice_row = o.first_row THEN o.combined END AS DECIMAL(18, 2)) AS combined_total,
           CAST(CASE WHEN e.invoice_row = o.first_row THEN f.carrier_fee END AS DECIMAL(18, 2)) AS recorded_total
    FROM express_invoice e
    LEFT JOIN orders o ON o.shipper_reference = e.shipper_reference
    LEFT JOIN fees f ON f.order_number = e.shipper_reference
)
SELECT r.shipper_reference, r.combined_total, r.recorded_total,
       CAST(r.recorded_total - r.combined_total AS DECIMAL(18, 2)) AS difference,
       (SELECT count(*) FROM express_invoice x WHERE x.shipper_reference = r.shipper_reference) AS airbill_count
FROM report r
WHERE r.combined_total IS NOT NULL AND (r.recorded_total IS NULL OR r.recorded_total <> r.combined_total)
