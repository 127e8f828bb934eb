-- Freight lines with manifest costs, first row per order id and markup.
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
),
joined AS (
    SELECT f.report_row, f.billing_ref2, f.service_type, f.pro_number, f.ship_date, f.pieces, f.weight_lb,
           f.charge_amount, f.accessorial_amount, m.manifest_row, m.negotiated_cost, m.markup_cost
    FROM freight_report f LEFT JOIN master m ON m.market_order_id IS NOT DISTINCT FROM f.billing_ref2
),
deduped AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY billing_ref2, markup_cost ORDER BY report_row, manifest_row) AS rn
        FROM joined)
    WHERE rn = 1
)
SELECT * FROM deduped
