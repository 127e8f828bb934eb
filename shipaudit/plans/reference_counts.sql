-- Kept lines and distinct packages per reference, before suffixing.
SELECT coalesce(shipment_reference_number_1, 'nan') AS ref,
       count(*) AS line_count,
       count(DISTINCT tracking_number) AS package_count
FROM charge_lines
WHERE tracking_number IS NOT NULL AND entered_weight IS DISTINCT FROM 0
GROUP BY 1
