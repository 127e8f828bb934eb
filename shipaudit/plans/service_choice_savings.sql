-- Every order's price beside the cheapest service for its zone and band.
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
parsed AS (
    SELECT order_row, service_type,
           coalesce(CASE WHEN regexp_matches(trim(regexp_replace(pricing_zone, '^[A-Za-z]+', '')), '^[+-]?[0-9]+$')
                         THEN TRY_CAST(trim(regexp_replace(pricing_zone, '^[A-Za-z]+', '')) AS INTEGER) END, 0) AS pricing_zone,
           coalesce(CASE WHEN regexp_matches(trim(weight), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                         THEN TRY_CAST(trim(weight) AS DOUBLE) END, 0) AS weight
    FROM parcel_orders
),
banded AS (
    SELECT order_row, service_type, pricing_zone,
           CASE WHEN weight < 1 THEN CAST(CAST(ceil(weight * 16) AS BIGINT) AS VARCHAR) || 'oz'
                ELSE CAST(CAST(ceil(weight) AS BIGINT) AS VARCHAR) || 'lb' END AS band
    FROM parsed
)
SELECT b.order_row, b.pricing_zone, b.band, b.service_type, own.c_amount AS price_amount,
       CASE WHEN own.c_amount = low.c_amount THEN b.service_type ELSE low.c_service END AS cheapest_service,
       low.c_amount AS cheapest_amount, own.c_amount - low.c_amount AS saving
FROM banded b
LEFT JOIN rates own ON own.c_zone = b.pricing_zone AND own.c_band = b.band AND own.c_service = b.service_type
LEFT JOIN cheapest low ON low.c_zone = b.pricing_zone AND low.c_band = b.band
