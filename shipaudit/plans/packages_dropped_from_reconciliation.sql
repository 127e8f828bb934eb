-- Packages whose every line has entered weight exactly 0.
SELECT tracking_number,
       arg_min(account_number, line_id) AS account_number,
       (array_agg(shipment_reference_number_1 ORDER BY line_id))[1] AS shipment_reference_number_1,
       count(*) AS line_count,
       CAST(sum(net_amount) AS DECIMAL(18, 2)) AS billed_total
FROM charge_lines
WHERE tracking_number IS NOT NULL
GROUP BY tracking_number
HAVING bool_and(coalesce(entered_weight = 0, false))
