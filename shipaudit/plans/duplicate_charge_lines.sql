-- Charge lines identical in every column but the line id, billed two or more times.
SELECT min(line_id) AS first_line_id, count(*) AS copies, tracking_number, invoice_number, charge_description,
       net_amount, CAST(net_amount * (count(*) - 1) AS DECIMAL(18, 2)) AS overcharge
FROM charge_lines
GROUP BY account_number, invoice_date, invoice_number, transaction_date, lead_shipment_number, shipment_reference_number_1, tracking_number, charge_category, charge_description, entered_weight, billed_weight, zone, net_amount, sender_name, sender_company_name, sender_address_line_1, sender_address_line_2, sender_city, sender_state, sender_postal, sender_country, receiver_name, receiver_company_name, receiver_address_line_1, receiver_address_line_2, receiver_city, receiver_state, receiver_postal, receiver_country, received_at
HAVING count(*) >= 2
