-- Orders that cannot be priced as sent: one row per failed check.
WITH services AS (SELECT DISTINCT service_type FROM rate_card),
repeats AS (
    SELECT billing_ref2 FROM parcel_orders WHERE billing_ref2 IS NOT NULL
    GROUP BY billing_ref2 HAVING count(*) > 1
),
o AS (
    SELECT p.*,
           regexp_matches(trim(regexp_replace(p.pricing_zone, '^[A-Za-z]+', '')), '^[+-]?[0-9]+$') AS zone_ok,
           regexp_matches(trim(p.weight), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AS weight_ok,
           s.service_type IS NOT NULL AS known_service,
           r.billing_ref2 IS NOT NULL AS repeated
    FROM parcel_orders p
    LEFT JOIN services s ON s.service_type = p.service_type
    LEFT JOIN repeats r ON r.billing_ref2 = p.billing_ref2
)
SELECT order_row, 'missing_order_id' AS reason, CAST(NULL AS VARCHAR) AS value FROM o WHERE billing_ref2 IS NULL
UNION ALL SELECT order_row, 'missing_zone', NULL FROM o WHERE pricing_zone IS NULL
UNION ALL SELECT order_row, 'bad_zone', pricing_zone FROM o WHERE pricing_zone IS NOT NULL AND NOT zone_ok
UNION ALL SELECT order_row, 'missing_weight', NULL FROM o WHERE weight IS NULL OR weight = ''
UNION ALL SELECT order_row, 'bad_weight', weight FROM o WHERE weight <> '' AND NOT weight_ok
UNION ALL SELECT order_row, 'unknown_service', service_type FROM o WHERE service_type IS NULL OR NOT known_service
UNION ALL SELECT order_row, 'repeated_order_id', billing_ref2 FROM o WHERE repeated
