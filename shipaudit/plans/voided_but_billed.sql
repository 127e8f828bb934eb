-- Express airbills billed although the manifest marks that package's label void.
WITH tokens AS (
    SELECT manifest_row, market_order_id,
           unnest(string_split(tracking_number, ',')) AS tok,
           generate_subscripts(string_split(tracking_number, ','), 1) AS pos,
           string_split(is_void, ',') AS voids
    FROM packed_manifest
),
voids AS (
    SELECT manifest_row, market_order_id,
           CASE WHEN starts_with(regexp_replace(tok, '^\s+|\s+$', '', 'g'), '`') THEN substr(regexp_replace(tok, '^\s+|\s+$', '', 'g'), 2) ELSE regexp_replace(tok, '^\s+|\s+$', '', 'g') END AS tracking
    FROM tokens
    WHERE lower(regexp_replace(voids[pos], '^\s+|\s+$', '', 'g')) = 'true'
)
SELECT e.invoice_row, v.manifest_row, e.airbill, e.invoice_no, e.shipment_total, v.market_order_id
FROM express_invoice e JOIN voids v ON v.tracking = e.airbill
