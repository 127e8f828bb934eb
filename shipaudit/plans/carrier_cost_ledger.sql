-- Every billed row of the five carriers, with its month.
WITH billed AS (
    SELECT 'parcel' AS carrier, line_id AS source_row, shipment_reference_number_1 AS order_reference,
           tracking_number, transaction_date AS charge_date, net_amount AS amount
    FROM charge_lines
    UNION ALL
    SELECT 'consolidator', invoice_row, order_id, tracking_number, ship_date, billed_amount FROM fulfillment_invoice
    UNION ALL
    SELECT 'postal', report_row, custom_message1, tracking_number, ship_date, postage_amount FROM postal_report
    UNION ALL
    SELECT 'freight', report_row, billing_ref2, pro_number, ship_date, charge_amount + coalesce(accessorial_amount, 0)
    FROM freight_report
    UNION ALL
    SELECT 'express', invoice_row, shipper_reference, airbill, shipment_date, shipment_total FROM express_invoice
)
SELECT carrier, source_row, order_reference, tracking_number, charge_date::DATE AS charge_date,
       date_trunc('month', charge_date)::DATE AS charge_month, amount::DECIMAL(18, 2) AS amount
FROM billed
