-- Fees of packages not invoiced in the month they shipped in, by month, with the open balance at its end.
WITH newest AS (
    SELECT *, row_number() OVER (PARTITION BY carrier_code, tracking_number
                                 ORDER BY exported_at DESC, coalesce(carrier_fee, 0) DESC) AS place
    FROM shipment_records WHERE carrier_code IN ('ups', 'fedex') AND tracking_number IS NOT NULL
),
shipped AS (
    SELECT carrier_code, tracking_number, date_trunc('month', min(ship_date))::DATE AS ship_month,
           sum(CASE WHEN place = 1 THEN coalesce(carrier_fee, 0) END) AS fee
    FROM newest GROUP BY ALL
),
billed AS (
    SELECT carrier_code, tracking_number, date_trunc('month', min(invoice_date))::DATE AS release_month, sum(amount) AS billed
    FROM (SELECT 'ups' AS carrier_code, tracking_number, invoice_date, net_amount AS amount FROM charge_lines
          UNION ALL SELECT 'fedex', airbill, invoice_date, shipment_total FROM express_invoice)
    GROUP BY ALL
),
accrued AS (
    SELECT * FROM shipped LEFT JOIN billed USING (carrier_code, tracking_number)
    WHERE ship_month IS NOT NULL AND (release_month IS NULL OR release_month > ship_month)
),
months AS (
    SELECT carrier_code, ship_month AS month FROM accrued
    UNION SELECT carrier_code, release_month FROM accrued WHERE release_month IS NOT NULL
)
SELECT m.carrier_code, m.month,
       coalesce(sum(fee) FILTER (ship_month = m.month), 0)::DECIMAL(18, 2) AS accrued_amount,
       coalesce(sum(fee) FILTER (release_month = m.month), 0)::DECIMAL(18, 2) AS released_amount,
       coalesce(sum(billed) FILTER (release_month = m.month), 0)::DECIMAL(18, 2) AS billed_amount,
       coalesce(sum(fee) FILTER (ship_month <= m.month AND (release_month IS NULL OR release_month > m.month)), 0)::DECIMAL(18, 2) AS closing_amount,
       count(*) FILTER (ship_month <= m.month AND (release_month IS NULL OR release_month > m.month)) AS open_packages
FROM months m JOIN accrued a ON a.carrier_code = m.carrier_code
GROUP BY m.carrier_code, m.month
