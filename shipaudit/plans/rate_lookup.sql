-- Every order priced from the card by parsed zone, weight band and service.
WITH rates AS (
    SELECT pricing_zone AS c_zone, weight AS c_band, service_type AS c_service, price AS c_price,
           CASE WHEN regexp_matches(trim(replace(price, '$', '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                THEN TRY_CAST(trim(replace(price, '$', '')) AS DECIMAL(18, 2)) END AS c_amount
    FROM (SELECT *, row_number() OVER (PARTITION BY pricing_zone, weight, service_type ORDER BY card_row DESC) AS rn
          FROM rate_card)
    WHERE rn = 1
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
    SELECT *, CASE WHEN weight < 1 THEN CAST(CAST(ceil(weight * 16) AS BIGINT) AS VARCHAR) || 'oz'
                   WHEN weight >= 1 THEN CAST(CAST(ceil(weight) AS BIGINT) AS VARCHAR) || 'lb' END AS band
    FROM parsed
)
SELECT b.order_row, b.pricing_zone, b.weight, b.band, b.service_type, r.c_price AS price, r.c_amount AS price_amount
FROM banded b
LEFT JOIN rates r ON r.c_zone = b.pricing_zone AND r.c_band = b.band AND r.c_service = b.service_type
