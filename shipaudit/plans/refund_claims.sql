-- Parcel lines billed again, express airbills of void labels, and express airbills billed again.
WITH content AS (
    SELECT * EXCLUDE (line_id), list(line_id) AS line_ids FROM charge_lines GROUP BY ALL
),
parcel AS (
    SELECT unnest(line_ids) AS source_row, list_min(line_ids) AS first_row, invoice_number, tracking_number, net_amount
    FROM content
),
tokens AS (
    SELECT unnest(string_split(tracking_number, ',')) AS token,
           generate_subscripts(string_split(tracking_number, ','), 1) AS place,
           string_split(is_void, ',') AS voids
    FROM packed_manifest
),
void AS (
    SELECT DISTINCT regexp_replace(regexp_replace(token, '^\s+|\s+$', '', 'g'), '^`', '') AS airbill
    FROM tokens
    WHERE lower(regexp_replace(voids[place], '^\s+|\s+$', '', 'g')) = 'true'
),
express AS (
    SELECT *, CASE
        WHEN airbill IN (FROM void) THEN 'voided_label'
        WHEN invoice_row > min(invoice_row) OVER (PARTITION BY airbill) THEN 'repeated_airbill' END AS reason
    FROM express_invoice
)
SELECT 'parcel' AS carrier, source_row, 'repeated_line' AS reason, invoice_number, tracking_number, net_amount AS claim_amount
FROM parcel WHERE source_row > first_row AND net_amount > 0
UNION ALL
SELECT 'express', invoice_row, reason, invoice_no, airbill, shipment_total
FROM express WHERE reason IS NOT NULL AND shipment_total > 0
