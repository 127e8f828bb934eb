WITH first_line AS (
    SELECT tracking_number, zone, charge_description AS service, date_trunc('month', invoice_date)::DATE AS invoice_month
    FROM charge_lines
    WHERE charge_category = 'SHP' AND tracking_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tracking_number ORDER BY line_id) = 1
),
surcharges AS (
    SELECT tracking_number, sum(net_amount) AS amount
    FROM charge_lines
    WHERE charge_category = 'ACC'
    GROUP BY tracking_number
),
rates AS (
    SELECT zone, service, invoice_month, count(*) AS package_count, coalesce(sum(amount), 0) AS surcharge_total
    FROM first_line LEFT JOIN surcharges USING (tracking_number)
    GROUP BY ALL
)
-- Ten thousandths of a dollar, rounded from hundred thousandths, so that halves are seen exactly.
SELECT zone, service, invoice_month, package_count, surcharge_total,
    (CASE WHEN surcharge_total < 0 THEN -1 ELSE 1 END)
        * (((abs(surcharge_total) * 100000)::HUGEINT // package_count + 5) // 10)::DECIMAL(18, 4) / 10000 AS surcharge_per_package,
    surcharge_per_package - lag(surcharge_per_package) OVER (PARTITION BY zone, service ORDER BY invoice_month) AS rate_change
FROM rates
