-- Every shipment row with the final reference of the last kept line of its tracking number.
WITH kept AS (
    SELECT line_id, tracking_number, coalesce(shipment_reference_number_1, 'nan') AS ref
    FROM charge_lines
    WHERE tracking_number IS NOT NULL AND entered_weight IS DISTINCT FROM 0
),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY ref) AS n,
           row_number() OVER (PARTITION BY ref ORDER BY tracking_number, line_id) AS k,
           row_number() OVER (ORDER BY ref, tracking_number, line_id) AS line_pos
    FROM kept
),
suffixed AS (
    SELECT *, CASE WHEN n > 1 AND length(ref) > 6 AND position('-' IN ref) = 0 AND position('nan' IN ref) = 0
                   THEN ref || '-' || CAST(n - k + 1 AS VARCHAR) ELSE ref END AS final_ref
    FROM ranked
),
last_ref AS (SELECT tracking_number, arg_max(final_ref, line_pos) AS mapped FROM suffixed GROUP BY tracking_number)
SELECT s.shipment_id, s.exported_at, s.tracking_number, s.order_number, s.carrier_fee,
       coalesce(m.mapped, s.order_number) AS final_ref, m.mapped IS NOT NULL AS repaired
FROM shipment_records s
LEFT JOIN last_ref m ON m.tracking_number = s.tracking_number
