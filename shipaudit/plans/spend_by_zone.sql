-- Packages, spend and billed shipping weight per zone and invoice month.
SELECT zone, CAST(date_trunc('month', invoice_date) AS DATE) AS invoice_month,
       count(DISTINCT tracking_number) AS package_count, CAST(sum(net_amount) AS DECIMAL(18, 2)) AS net_total,
       CAST(coalesce(sum(billed_weight) FILTER (WHERE charge_category = 'SHP'), 0) AS DOUBLE) AS billed_weight_total
FROM charge_lines
GROUP BY 1, 2
