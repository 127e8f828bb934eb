-- Lines, packages, net and shipping spend per account and invoice month.
SELECT account_number, CAST(date_trunc('month', invoice_date) AS DATE) AS invoice_month, count(*) AS line_count,
       count(DISTINCT tracking_number) AS package_count, CAST(sum(net_amount) AS DECIMAL(18, 2)) AS net_total,
       CAST(coalesce(sum(net_amount) FILTER (WHERE charge_category = 'SHP'), 0) AS DECIMAL(18, 2)) AS shipping_total
FROM charge_lines
GROUP BY 1, 2
