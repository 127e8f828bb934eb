-- Every packed tracking token stripped and prefixed with a backtick once.
SELECT manifest_row,
       array_to_string(list_transform(string_split(tracking_number, ','),
           lambda t: CASE WHEN starts_with(regexp_replace(t, '^\s+|\s+$', '', 'g'), '`') THEN regexp_replace(t, '^\s+|\s+$', '', 'g') ELSE '`' || regexp_replace(t, '^\s+|\s+$', '', 'g') END), ',') AS guarded_tracking
FROM packed_manifest
