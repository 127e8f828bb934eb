-- Accessorial lines, packages and amount per account and charge description.
SELECT account_number, charge_description, count(*) AS line_count, count(DISTINCT tracking_number) AS package_count,
       CAST(sum(net_amount) AS DECIMAL(18, 2)) AS total_amount
FROM charge_lines
WHERE charge_category = 'ACC'
GROUP BY account_number, charge_description
