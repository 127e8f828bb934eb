-- Packages billed above the entered weight rounded up to a whole pound.
WITH p AS (
    SELECT tracking_number, max(entered_weight) AS entered_weight, max(billed_weight) AS billed_weight,
           arg_min(zone, line_id) AS zone_first, (array_agg(zone ORDER BY line_id))[1] AS zone
    FROM charge_lines
    WHERE charge_category = 'SHP' AND tracking_number IS NOT NULL
    GROUP BY tracking_number
)
SELECT tracking_number, entered_weight, billed_weight, billed_weight - ceil(entered_weight) AS extra_pounds, zone
FROM p
WHERE billed_weight > ceil(entered_weight)
