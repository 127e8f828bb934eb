-- Billed total and line count per tracking number.
SELECT tracking_number, CAST(coalesce(sum(net_amount), 0) AS DECIMAL(18, 2)) AS billed_total, count(*) AS line_count
FROM charge_lines
WHERE tracking_number IS NOT NULL
GROUP BY tracking_number
