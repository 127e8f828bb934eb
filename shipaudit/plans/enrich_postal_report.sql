-- Postal labels with manifest costs and a carton weight band.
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
enriched AS (
    SELECT p.report_row, p.custom_message1, p.tracking_number, p.mail_class, p.postage_amount, p.ship_date,
           p.recipient_name, p.recipient_city, p.recipient_zip, p.weight_oz,
           m.manifest_row, m.negotiated_cost, m.markup_cost,
           coalesce(CASE WHEN regexp_matches(trim(m.carton_weight), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(m.carton_weight) AS DOUBLE) END, 0) AS pounds
    FROM postal_report p LEFT JOIN master m ON m.market_order_id IS NOT DISTINCT FROM p.custom_message1
),
banded AS (SELECT * EXCLUDE (pounds), CASE WHEN pounds < 1 THEN CAST(CAST(ceil(pounds * 16) AS BIGINT) AS VARCHAR) || 'oz' WHEN pounds >= 1 THEN CAST(CAST(ceil(pounds) AS BIGINT) AS VARCHAR) || 'lb' END AS carton_weight FROM enriched)
SELECT * FROM banded
