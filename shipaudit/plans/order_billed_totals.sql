-- Billed total per final reference: per kept line, and counting each package once.
WITH totals AS (
    SELECT tracking_number, coalesce(sum(net_amount), 0) AS package_total
    FROM charge_lines WHERE tracking_number IS NOT NULL GROUP BY tracking_number
),
kept AS (
    SELECT c.line_id, c.tracking_number, coalesce(c.shipment_reference_number_1, 'nan') AS ref, t.package_total
    FROM charge_lines c JOIN totals t ON t.tracking_number = c.tracking_number
    WHERE c.entered_weight IS DISTINCT FROM 0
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
),
once AS (
    SELECT final_ref, sum(package_total) AS package_billed_total
    FROM (SELECT DISTINCT final_ref, tracking_number, package_total FROM suffixed)
    GROUP BY final_ref
)
SELECT s.final_ref, count(*) AS line_count,
       CAST(sum(s.package_total) AS DECIMAL(18, 2)) AS billed_total,
       CAST(any_value(o.package_billed_total) AS DECIMAL(18, 2)) AS package_billed_total
FROM suffixed s JOIN once o ON o.final_ref = s.final_ref
GROUP BY s.final_ref
