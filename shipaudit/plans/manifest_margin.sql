-- Marked-up and negotiated totals per manifest order and the margin between them.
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
)
SELECT *, CAST(markup_total - negotiated_total AS DECIMAL(18, 2)) AS margin FROM s
