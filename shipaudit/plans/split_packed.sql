-- The ten packed columns as token lists; null cells give empty lists.
SELECT manifest_row, market_order_id,
       coalesce(string_split(tracking_number, ','), []::VARCHAR[]) AS tracking_number,
       coalesce(string_split(markup_cost, ','), []::VARCHAR[]) AS markup_cost,
       coalesce(string_split(negotiated_cost, ','), []::VARCHAR[]) AS negotiated_cost,
       coalesce(string_split(carton_weight, ','), []::VARCHAR[]) AS carton_weight,
       coalesce(string_split(class, ','), []::VARCHAR[]) AS class,
       coalesce(string_split(shipped_carrier_code, ','), []::VARCHAR[]) AS shipped_carrier_code,
       coalesce(string_split(carrier, ','), []::VARCHAR[]) AS carrier,
       coalesce(string_split(is_void, ','), []::VARCHAR[]) AS is_void,
       coalesce(string_split(date_shipped, ','), []::VARCHAR[]) AS date_shipped,
       coalesce(string_split(ship_username, ','), []::VARCHAR[]) AS ship_username
FROM packed_manifest
