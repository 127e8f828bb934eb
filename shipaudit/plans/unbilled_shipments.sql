-- Parcel shipments whose tracking number never appears on the carrier invoice.
WITH missing AS (
    SELECT s.* FROM shipment_records s
    WHERE s.carrier_code = 'ups' AND s.tracking_number IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM charge_lines c WHERE c.tracking_number = s.tracking_number)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY exported_at DESC, shipment_id DESC NULLS LAST, order_number DESC NULLS LAST, tracking_number DESC NULLS LAST, ship_date DESC NULLS LAST, carrier_code DESC NULLS LAST, service_code DESC NULLS LAST, carrier_fee DESC NULLS LAST, weight_oz DESC NULLS LAST, store_name DESC NULLS LAST, recipient_name DESC NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY shipment_id) AS export_rows
    FROM missing
)
SELECT shipment_id, tracking_number, order_number, carrier_fee, export_rows FROM ranked WHERE rn = 1
