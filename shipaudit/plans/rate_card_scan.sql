-- One price per zone, band and service: the row with the highest card_row.
SELECT pricing_zone, weight, service_type, card_row, price,
       CASE WHEN regexp_matches(trim(replace(price, '$', '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
            THEN TRY_CAST(trim(replace(price, '$', '')) AS DECIMAL(18, 2)) END AS price_amount
FROM (
    SELECT *, row_number() OVER (PARTITION BY pricing_zone, weight, service_type ORDER BY card_row DESC) AS rn
    FROM rate_card
)
WHERE rn = 1
