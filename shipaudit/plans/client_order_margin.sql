-- Postal, freight and express bills per warehouse order against its marked-up and negotiated costs.
WITH t AS (
    SELECT manifest_row, market_order_id,
           CAST(len(string_split(tracking_number, ',')) AS INTEGER) AS package_count,
           list_filter(list_transform(string_split(markup_cost, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
                       lambda x: regexp_matches(x, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')) AS m,
           list_filter(list_transform(string_split(negotiated_cost, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
                       lambda x: regexp_matches(x, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')) AS n
    FROM packed_manifest
),
s AS (
    SELECT manifest_row, market_order_id, package_count,
           CASE WHEN len(m) > 0 THEN CAST(list_sum(list_transform(m, lambda x: CAST(x AS DECIMAL(18, 2)))) AS DECIMAL(18, 2)) END AS markup_total,
           CASE WHEN len(n) > 0 THEN CAST(list_sum(list_transform(n, lambda x: CAST(x AS DECIMAL(18, 2)))) AS DECIMAL(18, 2)) END AS negotiated_total
    FROM t
),
charged AS (
    SELECT coalesce(market_order_id, '<none>') AS k, count(*) AS manifest_rows, sum(markup_total) AS markup_total,
           sum(negotiated_total) AS negotiated_total
    FROM s GROUP BY k
),
billed AS (
    SELECT coalesce(order_id, '<none>') AS k, count(*) AS billed_rows, coalesce(sum(amount), 0) AS billed_total
    FROM (SELECT custom_message1 AS order_id, postage_amount AS amount FROM postal_report
          UNION ALL SELECT billing_ref2, charge_amount + coalesce(accessorial_amount, 0) FROM freight_report
          UNION ALL SELECT shipper_reference, shipment_total FROM express_invoice)
    GROUP BY k
)
SELECT nullif(k, '<none>') AS order_id, coalesce(manifest_rows, 0) AS manifest_rows, coalesce(billed_rows, 0) AS billed_rows,
       markup_total, negotiated_total, coalesce(billed_total, 0) AS billed_total,
       markup_total - billed_total AS margin, billed_total - negotiated_total AS cost_overrun
FROM charged FULL JOIN billed USING (k)
