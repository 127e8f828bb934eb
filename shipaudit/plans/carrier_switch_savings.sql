-- Parcel packages priced at the consolidator's cheapest service.
WITH rates AS (
    SELECT pricing_zone AS c_zone, weight AS c_band, service_type AS c_service,
           TRY_CAST(trim(replace(price, '$', '')) AS DECIMAL(18, 2)) AS c_amount
    FROM (SELECT *, row_number() OVER (PARTITION BY pricing_zone, weight, service_type ORDER BY card_row DESC) AS rn
          FROM rate_card)
    WHERE rn = 1
),
cheapest AS (
    SELECT c_zone, c_band, c_service, c_amount
    FROM (SELECT *, row_number() OVER (PARTITION BY c_zone, c_band ORDER BY c_amount, c_service) AS place
          FROM rates WHERE c_amount IS NOT NULL)
    WHERE place = 1
),
shipping AS (
    SELECT *, row_number() OVER (PARTITION BY tracking_number ORDER BY line_id) AS place
    FROM charge_lines WHERE charge_category = 'SHP' AND tracking_number IS NOT NULL
),
parsed AS (
    SELECT tracking_number, account_number,
           coalesce(CASE WHEN regexp_matches(trim(regexp_replace(zone, '^[A-Za-z]+', '')), '^[+-]?[0-9]+$')
                         THEN TRY_CAST(trim(regexp_replace(zone, '^[A-Za-z]+', '')) AS INTEGER) END, 0) AS pricing_zone,
           CASE WHEN isnan(coalesce(entered_weight, 0)) THEN 0 ELSE coalesce(entered_weight, 0) END AS weight
    FROM shipping WHERE place = 1
),
banded AS (
    SELECT tracking_number, account_number, pricing_zone,
           CASE WHEN weight < 1 THEN CAST(CAST(ceil(weight * 16) AS BIGINT) AS VARCHAR) || 'oz'
                ELSE CAST(CAST(ceil(weight) AS BIGINT) AS VARCHAR) || 'lb' END AS band
    FROM parsed
),
totals AS (
    SELECT tracking_number, CAST(coalesce(sum(net_amount), 0) AS DECIMAL(18, 2)) AS billed_total
    FROM charge_lines GROUP BY tracking_number
)
SELECT tracking_number, account_number, pricing_zone, band, billed_total, c_service AS switch_service,
       c_amount AS switch_amount, billed_total - c_amount AS saving
FROM banded
JOIN totals USING (tracking_number)
LEFT JOIN cheapest ON c_zone = pricing_zone AND c_band = band
