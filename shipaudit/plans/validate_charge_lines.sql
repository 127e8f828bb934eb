-- One row per charge line and failed check.
WITH groups AS (
    SELECT account_number, invoice_date, invoice_number, transaction_date, lead_shipment_number, shipment_reference_number_1, tracking_number, charge_category, charge_description, entered_weight, billed_weight, zone, net_amount, sender_name, sender_company_name, sender_address_line_1, sender_address_line_2, sender_city, sender_state, sender_postal, sender_country, receiver_name, receiver_company_name, receiver_address_line_1, receiver_address_line_2, receiver_city, receiver_state, receiver_postal, receiver_country, received_at, min(line_id) AS first_line_id
    FROM charge_lines GROUP BY ALL HAVING count(*) >= 2
),
flagged AS (
    SELECT c.*, g.first_line_id
    FROM charge_lines c LEFT JOIN groups g ON c.account_number IS NOT DISTINCT FROM g.account_number AND c.invoice_date IS NOT DISTINCT FROM g.invoice_date AND c.invoice_number IS NOT DISTINCT FROM g.invoice_number AND c.transaction_date IS NOT DISTINCT FROM g.transaction_date AND c.lead_shipment_number IS NOT DISTINCT FROM g.lead_shipment_number AND c.shipment_reference_number_1 IS NOT DISTINCT FROM g.shipment_reference_number_1 AND c.tracking_number IS NOT DISTINCT FROM g.tracking_number AND c.charge_category IS NOT DISTINCT FROM g.charge_category AND c.charge_description IS NOT DISTINCT FROM g.charge_description AND c.entered_weight IS NOT DISTINCT FROM g.entered_weight AND c.billed_weight IS NOT DISTINCT FROM g.billed_weight AND c.zone IS NOT DISTINCT FROM g.zone AND c.net_amount IS NOT DISTINCT FROM g.net_amount AND c.sender_name IS NOT DISTINCT FROM g.sender_name AND c.sender_company_name IS NOT DISTINCT FROM g.sender_company_name AND c.sender_address_line_1 IS NOT DISTINCT FROM g.sender_address_line_1 AND c.sender_address_line_2 IS NOT DISTINCT FROM g.sender_address_line_2 AND c.sender_city IS NOT DISTINCT FROM g.sender_city AND c.sender_state IS NOT DISTINCT FROM g.sender_state AND c.sender_postal IS NOT DISTINCT FROM g.sender_postal AND c.sender_country IS NOT DISTINCT FROM g.sender_country AND c.receiver_name IS NOT DISTINCT FROM g.receiver_name AND c.receiver_company_name IS NOT DISTINCT FROM g.receiver_company_name AND c.receiver_address_line_1 IS NOT DISTINCT FROM g.receiver_address_line_1 AND c.receiver_address_line_2 IS NOT DISTINCT FROM g.receiver_address_line_2 AND c.receiver_city IS NOT DISTINCT FROM g.receiver_city AND c.receiver_state IS NOT DISTINCT FROM g.receiver_state AND c.receiver_postal IS NOT DISTINCT FROM g.receiver_postal AND c.receiver_country IS NOT DISTINCT FROM g.receiver_country AND c.received_at IS NOT DISTINCT FROM g.received_at
)
SELECT line_id, 'missing_tracking' AS reason FROM flagged WHERE tracking_number IS NULL
UNION ALL SELECT line_id, 'missing_reference' FROM flagged WHERE shipment_reference_number_1 IS NULL
UNION ALL SELECT line_id, 'missing_weight' FROM flagged WHERE charge_category = 'SHP' AND entered_weight IS NULL
UNION ALL SELECT line_id, 'repeated_line' FROM flagged WHERE line_id > first_line_id
UNION ALL SELECT line_id, 'padded_reference' FROM flagged
    WHERE shipment_reference_number_1 <> regexp_replace(shipment_reference_number_1, '^\s+|\s+$', '', 'g')
