-- Current state per shipment id: its row with the latest export time (other columns break ties).
SELECT shipment_id, order_number, tracking_number, ship_date, carrier_code, service_code, carrier_fee, weight_oz, store_name, recipient_name, exported_at
FROM (SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY exported_at DESC, shipment_id DESC NULLS LAST, order_number DESC NULLS LAST, tracking_number DESC NULLS LAST, ship_date DESC NULLS LAST, carrier_code DESC NULLS LAST, service_code DESC NULLS LAST, carrier_fee DESC NULLS LAST, weight_oz DESC NULLS LAST, store_name DESC NULLS LAST, recipient_name DESC NULLS LAST) AS rn FROM shipment_records)
WHERE rn = 1
