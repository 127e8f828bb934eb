-- Billed packages the shipping system has no record of.
SELECT tracking_number, (array_agg(account_number ORDER BY line_id))[1] AS account_number,
       (array_agg(shipment_reference_number_1 ORDER BY line_id))[1] AS shipment_reference_number_1,
       count(*) AS line_count, CAST(sum(net_amount) AS DECIMAL(18, 2)) AS billed_total
FROM charge_lines c
WHERE tracking_number IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shipment_records s WHERE s.tracking_number = c.tracking_number)
GROUP BY tracking_number
