-- References on more than one kept line, before and after suffixing.
WITH kept AS (
    SELECT line_id, tracking_number, coalesce(shipment_reference_number_1, 'nan') AS ref
    FROM charge_lines
    WHERE tracking_number IS NOT NULL AND entered_weight IS DISTINCT FROM 0
),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY ref) AS n,
           row_number() OVER (PARTITION BY ref ORDER BY tracking_number, line_id) AS k
    FROM kept
),
suffixed AS (
    SELECT *, CASE WHEN n > 1 AND length(ref) > 6 AND position('-' IN ref) = 0 AND position('nan' IN ref) = 0
                   THEN ref || '-' || CAST(n - k + 1 AS VARCHAR) ELSE ref END AS final_ref
    FROM ranked
)
SELECT 'before' AS stage, ref, count(*) AS line_count FROM suffixed GROUP BY ref HAVING count(*) > 1
UNION ALL
SELECT 'after' AS stage, final_ref AS ref, count(*) AS line_count FROM suffixed GROUP BY final_ref HAVING count(*) > 1
