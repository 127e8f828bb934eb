-- Manifest rows with a billable markup token.
SELECT manifest_row, market_order_id,
       CAST(len(list_filter(string_split(markup_cost, ','), lambda t: regexp_replace(t, '^\s+|\s+$', '', 'g') <> '0.00')) AS INTEGER) AS billable_tokens,
       CAST(len(string_split(markup_cost, ',')) AS INTEGER) AS token_count
FROM packed_manifest
WHERE len(list_filter(string_split(markup_cost, ','), lambda t: regexp_replace(t, '^\s+|\s+$', '', 'g') <> '0.00')) > 0
