-- Express airbills with the manifest order id and costs.
WITH master AS (
SELECT manifest_row, market_order_id,
       CASE WHEN starts_with(regexp_replace(string_split(tracking_number, ',')[-1], '^\s+|\s+$', '', 'g'), '`')
            THEN regexp_replace(string_split(tracking_number, ',')[-1], '^\s+|\s+$', '', 'g')
            ELSE '`' || regexp_replace(string_split(tracking_number, ',')[-1], '^\s+|\s+$', '', 'g') END AS tracking_number,
       array_to_string(list_filter(string_split(markup_cost, ','), lambda t: regexp_replace(t, '^\s+|\s+$', '', 'g') <> '0.00'), ',') AS markup_cost,
       array_to_string(list_filter(string_split(negotiated_cost, ','), lambda t: regexp_replace(t, '^\s+|\s+$', '', 'g') <> '0.00'), ',') AS negotiated_cost,
       string_split(carton_weight, ',')[-1] AS carton_weight,
       string_split(class, ',')[-1] AS class,
       string_split(shipped_carrier_code, ',')[-1] AS shipped_carrier_code,
       string_split(carrier, ',')[-1] AS carrier,
       string_split(is_void, ',')[-1] AS is_void,
       string_split(date_shipped, ',')[-1] AS date_shipped,
       string_split(ship_username, ',')[-1] AS ship_username
FROM packed_manifest
WHERE len(list_filter(string_split(markup_cost, ','), lambda t: regexp_replace(t, '^\s+|\s+$', '', 'g') <> '0.00')) > 0
)
SELECT e.invoice_row, e.invoice_no, e.invoice_date, m.market_order_id, '`' || e.airbill AS tracking_number,
       e.consignee_name, e.consignee_attention, e.consignee_address_1, e.consignee_address_2, e.consignee_city,
       e.consignee_state, e.consignee_zip_code, e.consignee_country_code, e.shipment_date, e.product_code, e.zone,
       e.billed_weight, e.pieces, e.dimensions, e.shipment_total, e.base_charge_amount,
       m.markup_cost, m.negotiated_cost, m.manifest_row
FROM express_invoice e LEFT JOIN master m ON m.tracking_number = '`' || e.airbill
