-- Row count and non-null count of every column of the nine audit feeds.
SELECT 'charge_lines' AS table_name, 'line_id' AS column_name, 1 AS column_position, count(*) AS row_count, count("line_id") AS non_null FROM charge_lines
UNION ALL SELECT 'charge_lines' AS table_name, 'account_number' AS column_name, 2 AS column_position, count(*) AS row_count, count("account_number") AS non_null FROM charge_lines
UNION ALL SELECT 'charge_lines' AS table_name, 'invoice_date' AS column_name, 3 AS column_position, count(*) AS row_count, count("invoice_date") AS non_null FROM charge_lines
UNION ALL SELECT 'charge_lines' AS table_name, 'invoice_number' AS column_name, 4 AS column_position, count(*) AS row_count, count("invoice_number") AS non_null FROM charge_lines
UNION ALL SELECT 'charge_lines' AS table_name, 'transaction_date' AS column_name, 5 AS column_position, count(*) AS row_count, count("transaction_date") AS non_null FROM charge_lines
UNION ALL SELECT 'charge_lines' AS table_name, 'lead_shipment_number' AS column_name, 6 AS column_position, count(*) AS row_count, count("lead_shipment_number") AS non_null FROM charge_lines
UNION ALL SELECT 'charge_lines' AS table_name, 'shipment_reference_number_1' AS column_name, 7 AS column_position, count(*) AS row_count, count("shipment_reference_number_1") AS non_null FROM charge_lines
UNION ALL SELECT 'charge_lines' AS table_name, 'tracking_number' AS column_name, 8 AS column_position, count(*) AS row_count, count("tracking_number") AS non_null FROM charge_lines
UNION ALL SELECT 'charge_lines' AS table_name, 'charge_category' AS column_name, 9 AS column_position, count(*) AS row_count, count("charge_category") AS non_null FROM charge_lines
UNION ALL SELECT 'charge_lines' AS table_name, 'charge_description' AS column_name, 10 AS column_position, count(*) AS row_count, count("charge_description") AS non_null FROM charge_lines
UNION ALL SELECT 'charge_lines' AS table_name, 'entered_weight' AS column_name, 11 AS column_position, count(*) AS row_count, count("entered_weight") AS non_null FROM charge_lines
UNION ALL SELECT 'charge_lines' AS table_name, 'billed_weight' AS column_name, 12 AS column_position, count(*) AS row_count, count("billed_weight") AS non_null FROM charge_lines
UNION ALL SELECT 'charge_lines' AS table_name, 'zone' AS column_name, 13 AS column_position, count(*) AS row_count, count("zone") AS non_null FROM charge_lines
UNION ALL SELECT 'charge_lines' AS table_name, 'net_amount' AS column_name, 14 AS column_position, count(*) AS row_count, count("net_amount") AS non_null FROM charge_lines
UNION ALL SELECT 'charge_lines' AS table_name, 'sender_name' AS column_name, 15 AS column_position, count(*) AS row_count, count("sender_name") AS non_null FROM charge_lines
UNION ALL SELECT 'charge_lines' AS table_name, 'sender_company_name' AS column_name, 16 AS column_position, count(*) AS row_count, count("sender_company_name") AS non_null FROM charge_lines
UNION ALL SELECT 'charge_lines' AS table_name, 'sender_address_line_1' AS column_name, 17 AS column_position, count(*) AS row_count, count("sender_address_line_1") AS non_null FROM charge_lines
UNION ALL SELECT 'charge_lines' AS table_name, 'sender_address_line_2' AS column_name, 18 AS column_position, count(*) AS row_count, count("sender_address_line_2") AS non_null FROM charge_lines
UNION ALL SELECT 'charge_lines' AS table_name, 'sender_city' AS column_name, 19 AS column_position, count(*) AS row_count, count("sender_city") AS non_null FROM charge_lines
UNION ALL SELECT 'charge_lines' AS table_name, 'sender_state' AS column_name, 20 AS column_position, count(*) AS row_count, count("sender_state") AS non_null FROM charge_lines
UNION ALL SELECT 'charge_lines' AS table_name, 'sender_postal' AS column_name, 21 AS column_position, count(*) AS row_count, count("sender_postal") AS non_null FROM charge_lines
UNION ALL SELECT 'charge_lines' AS table_name, 'sender_country' AS column_name, 22 AS column_position, count(*) AS row_count, count("sender_country") AS non_null FROM charge_lines
UNION ALL SELECT 'charge_lines' AS table_name, 'receiver_name' AS column_name, 23 AS column_position, count(*) AS row_count, count("receiver_name") AS non_null FROM charge_lines
UNION ALL SELECT 'charge_lines' AS table_name, 'receiver_company_name' AS column_name, 24 AS column_position, count(*) AS row_count, count("receiver_company_name") AS non_null FROM charge_lines
UNION ALL SELECT 'charge_lines' AS table_name, 'receiver_address_line_1' AS column_name, 25 AS column_position, count(*) AS row_count, count("receiver_address_line_1") AS non_null FROM charge_lines
UNION ALL SELECT 'charge_lines' AS table_name, 'receiver_address_line_2' AS column_name, 26 AS column_position, count(*) AS row_count, count("receiver_address_line_2") AS non_null FROM charge_lines
UNION ALL SELECT 'charge_lines' AS table_name, 'receiver_city' AS column_name, 27 AS column_position, count(*) AS row_count, count("receiver_city") AS non_null FROM charge_lines
UNION ALL SELECT 'charge_lines' AS table_name, 'receiver_state' AS column_name, 28 AS column_position, count(*) AS row_count, count("receiver_state") AS non_null FROM charge_lines
UNION ALL SELECT 'charge_lines' AS table_name, 'receiver_postal' AS column_name, 29 AS column_position, count(*) AS row_count, count("receiver_postal") AS non_null FROM charge_lines
UNION ALL SELECT 'charge_lines' AS table_name, 'receiver_country' AS column_name, 30 AS column_position, count(*) AS row_count, count("receiver_country") AS non_null FROM charge_lines
UNION ALL SELECT 'charge_lines' AS table_name, 'received_at' AS column_name, 31 AS column_position, count(*) AS row_count, count("received_at") AS non_null FROM charge_lines
UNION ALL SELECT 'shipment_records' AS table_name, 'shipment_id' AS column_name, 1 AS column_position, count(*) AS row_count, count("shipment_id") AS non_null FROM shipment_records
UNION ALL SELECT 'shipment_records' AS table_name, 'order_number' AS column_name, 2 AS column_position, count(*) AS row_count, count("order_number") AS non_null FROM shipment_records
UNION ALL SELECT 'shipment_records' AS table_name, 'tracking_number' AS column_name, 3 AS column_position, count(*) AS row_count, count("tracking_number") AS non_null FROM shipment_records
UNION ALL SELECT 'shipment_records' AS table_name, 'ship_date' AS column_name, 4 AS column_position, count(*) AS row_count, count("ship_date") AS non_null FROM shipment_records
UNION ALL SELECT 'shipment_records' AS table_name, 'carrier_code' AS column_name, 5 AS column_position, count(*) AS row_count, count("carrier_code") AS non_null FROM shipment_records
UNION ALL SELECT 'shipment_records' AS table_name, 'service_code' AS column_name, 6 AS column_position, count(*) AS row_count, count("service_code") AS non_null FROM shipment_records
UNION ALL SELECT 'shipment_records' AS table_name, 'carrier_fee' AS column_name, 7 AS column_position, count(*) AS row_count, count("carrier_fee") AS non_null FROM shipment_records
UNION ALL SELECT 'shipment_records' AS table_name, 'weight_oz' AS column_name, 8 AS column_position, count(*) AS row_count, count("weight_oz") AS non_null FROM shipment_records
UNION ALL SELECT 'shipment_records' AS table_name, 'store_name' AS column_name, 9 AS column_position, count(*) AS row_count, count("store_name") AS non_null FROM shipment_records
UNION ALL SELECT 'shipment_records' AS table_name, 'recipient_name' AS column_name, 10 AS column_position, count(*) AS row_count, count("recipient_name") AS non_null FROM shipment_records
UNION ALL SELECT 'shipment_records' AS table_name, 'exported_at' AS column_name, 11 AS column_position, count(*) AS row_count, count("exported_at") AS non_null FROM shipment_records
UNION ALL SELECT 'rate_card' AS table_name, 'card_row' AS column_name, 1 AS column_position, count(*) AS row_count, count("card_row") AS non_null FROM rate_card
UNION ALL SELECT 'rate_card' AS table_name, 'pricing_zone' AS column_name, 2 AS column_position, count(*) AS row_count, count("pricing_zone") AS non_null FROM rate_card
UNION ALL SELECT 'rate_card' AS table_name, 'price' AS column_name, 3 AS column_position, count(*) AS row_count, count("price") AS non_null FROM rate_card
UNION ALL SELECT 'rate_card' AS table_name, 'weight' AS column_name, 4 AS column_position, count(*) AS row_count, count("weight") AS non_null FROM rate_card
UNION ALL SELECT 'rate_card' AS table_name, 'service_type' AS column_name, 5 AS column_position, count(*) AS row_count, count("service_type") AS non_null FROM rate_card
UNION ALL SELECT 'parcel_orders' AS table_name, 'order_row' AS column_name, 1 AS column_position, count(*) AS row_count, count("order_row") AS non_null FROM parcel_orders
UNION ALL SELECT 'parcel_orders' AS table_name, 'billing_ref2' AS column_name, 2 AS column_position, count(*) AS row_count, count("billing_ref2") AS non_null FROM parcel_orders
UNION ALL SELECT 'parcel_orders' AS table_name, 'pricing_zone' AS column_name, 3 AS column_position, count(*) AS row_count, count("pricing_zone") AS non_null FROM parcel_orders
UNION ALL SELECT 'parcel_orders' AS table_name, 'service_type' AS column_name, 4 AS column_position, count(*) AS row_count, count("service_type") AS non_null FROM parcel_orders
UNION ALL SELECT 'parcel_orders' AS table_name, 'weight' AS column_name, 5 AS column_position, count(*) AS row_count, count("weight") AS non_null FROM parcel_orders
UNION ALL SELECT 'parcel_orders' AS table_name, 'ship_date' AS column_name, 6 AS column_position, count(*) AS row_count, count("ship_date") AS non_null FROM parcel_orders
UNION ALL SELECT 'parcel_orders' AS table_name, 'recipient_name' AS column_name, 7 AS column_position, count(*) AS row_count, count("recipient_name") AS non_null FROM parcel_orders
UNION ALL SELECT 'parcel_orders' AS table_name, 'recipient_postal' AS column_name, 8 AS column_position, count(*) AS row_count, count("recipient_postal") AS non_null FROM parcel_orders
UNION ALL SELECT 'parcel_orders' AS table_name, 'declared_value' AS column_name, 9 AS column_position, count(*) AS row_count, count("declared_value") AS non_null FROM parcel_orders
UNION ALL SELECT 'fulfillment_invoice' AS table_name, 'invoice_row' AS column_name, 1 AS column_position, count(*) AS row_count, count("invoice_row") AS non_null FROM fulfillment_invoice
UNION ALL SELECT 'fulfillment_invoice' AS table_name, 'invoice_number' AS column_name, 2 AS column_position, count(*) AS row_count, count("invoice_number") AS non_null FROM fulfillment_invoice
UNION ALL SELECT 'fulfillment_invoice' AS table_name, 'order_id' AS column_name, 3 AS column_position, count(*) AS row_count, count("order_id") AS non_null FROM fulfillment_invoice
UNION ALL SELECT 'fulfillment_invoice' AS table_name, 'tracking_number' AS column_name, 4 AS column_position, count(*) AS row_count, count("tracking_number") AS non_null FROM fulfillment_invoice
UNION ALL SELECT 'fulfillment_invoice' AS table_name, 'package_weight' AS column_name, 5 AS column_position, count(*) AS row_count, count("package_weight") AS non_null FROM fulfillment_invoice
UNION ALL SELECT 'fulfillment_invoice' AS table_name, 'ship_date' AS column_name, 6 AS column_position, count(*) AS row_count, count("ship_date") AS non_null FROM fulfillment_invoice
UNION ALL SELECT 'fulfillment_invoice' AS table_name, 'service_level' AS column_name, 7 AS column_position, count(*) AS row_count, count("service_level") AS non_null FROM fulfillment_invoice
UNION ALL SELECT 'fulfillment_invoice' AS table_name, 'billed_amount' AS column_name, 8 AS column_position, count(*) AS row_count, count("billed_amount") AS non_null FROM fulfillment_invoice
UNION ALL SELECT 'packed_manifest' AS table_name, 'manifest_row' AS column_name, 1 AS column_position, count(*) AS row_count, count("manifest_row") AS non_null FROM packed_manifest
UNION ALL SELECT 'packed_manifest' AS table_name, 'market_order_id' AS column_name, 2 AS column_position, count(*) AS row_count, count("market_order_id") AS non_null FROM packed_manifest
UNION ALL SELECT 'packed_manifest' AS table_name, 'tracking_number' AS column_name, 3 AS column_position, count(*) AS row_count, count("tracking_number") AS non_null FROM packed_manifest
UNION ALL SELECT 'packed_manifest' AS table_name, 'markup_cost' AS column_name, 4 AS column_position, count(*) AS row_count, count("markup_cost") AS non_null FROM packed_manifest
UNION ALL SELECT 'packed_manifest' AS table_name, 'negotiated_cost' AS column_name, 5 AS column_position, count(*) AS row_count, count("negotiated_cost") AS non_null FROM packed_manifest
UNION ALL SELECT 'packed_manifest' AS table_name, 'carton_weight' AS column_name, 6 AS column_position, count(*) AS row_count, count("carton_weight") AS non_null FROM packed_manifest
UNION ALL SELECT 'packed_manifest' AS table_name, 'class' AS column_name, 7 AS column_position, count(*) AS row_count, count("class") AS non_null FROM packed_manifest
UNION ALL SELECT 'packed_manifest' AS table_name, 'shipped_carrier_code' AS column_name, 8 AS column_position, count(*) AS row_count, count("shipped_carrier_code") AS non_null FROM packed_manifest
UNION ALL SELECT 'packed_manifest' AS table_name, 'carrier' AS column_name, 9 AS column_position, count(*) AS row_count, count("carrier") AS non_null FROM packed_manifest
UNION ALL SELECT 'packed_manifest' AS table_name, 'is_void' AS column_name, 10 AS column_position, count(*) AS row_count, count("is_void") AS non_null FROM packed_manifest
UNION ALL SELECT 'packed_manifest' AS table_name, 'date_shipped' AS column_name, 11 AS column_position, count(*) AS row_count, count("date_shipped") AS non_null FROM packed_manifest
UNION ALL SELECT 'packed_manifest' AS table_name, 'ship_username' AS column_name, 12 AS column_position, count(*) AS row_count, count("ship_username") AS non_null FROM packed_manifest
UNION ALL SELECT 'postal_report' AS table_name, 'report_row' AS column_name, 1 AS column_position, count(*) AS row_count, count("report_row") AS non_null FROM postal_report
UNION ALL SELECT 'postal_report' AS table_name, 'custom_message1' AS column_name, 2 AS column_position, count(*) AS row_count, count("custom_message1") AS non_null FROM postal_report
UNION ALL SELECT 'postal_report' AS table_name, 'tracking_number' AS column_name, 3 AS column_position, count(*) AS row_count, count("tracking_number") AS non_null FROM postal_report
UNION ALL SELECT 'postal_report' AS table_name, 'mail_class' AS column_name, 4 AS column_position, count(*) AS row_count, count("mail_class") AS non_null FROM postal_report
UNION ALL SELECT 'postal_report' AS table_name, 'postage_amount' AS column_name, 5 AS column_position, count(*) AS row_count, count("postage_amount") AS non_null FROM postal_report
UNION ALL SELECT 'postal_report' AS table_name, 'ship_date' AS column_name, 6 AS column_position, count(*) AS row_count, count("ship_date") AS non_null FROM postal_report
UNION ALL SELECT 'postal_report' AS table_name, 'recipient_name' AS column_name, 7 AS column_position, count(*) AS row_count, count("recipient_name") AS non_null FROM postal_report
UNION ALL SELECT 'postal_report' AS table_name, 'recipient_city' AS column_name, 8 AS column_position, count(*) AS row_count, count("recipient_city") AS non_null FROM postal_report
UNION ALL SELECT 'postal_report' AS table_name, 'recipient_zip' AS column_name, 9 AS column_position, count(*) AS row_count, count("recipient_zip") AS non_null FROM postal_report
UNION ALL SELECT 'postal_report' AS table_name, 'weight_oz' AS column_name, 10 AS column_position, count(*) AS row_count, count("weight_oz") AS non_null FROM postal_report
UNION ALL SELECT 'freight_report' AS table_name, 'report_row' AS column_name, 1 AS column_position, count(*) AS row_count, count("report_row") AS non_null FROM freight_report
UNION ALL SELECT 'freight_report' AS table_name, 'billing_ref2' AS column_name, 2 AS column_position, count(*) AS row_count, count("billing_ref2") AS non_null FROM freight_report
UNION ALL SELECT 'freight_report' AS table_name, 'service_type' AS column_name, 3 AS column_position, count(*) AS row_count, count("service_type") AS non_null FROM freight_report
UNION ALL SELECT 'freight_report' AS table_name, 'pro_number' AS column_name, 4 AS column_position, count(*) AS row_count, count("pro_number") AS non_null FROM freight_report
UNION ALL SELECT 'freight_report' AS table_name, 'ship_date' AS column_name, 5 AS column_position, count(*) AS row_count, count("ship_date") AS non_null FROM freight_report
UNION ALL SELECT 'freight_report' AS table_name, 'pieces' AS column_name, 6 AS column_position, count(*) AS row_count, count("pieces") AS non_null FROM freight_report
UNION ALL SELECT 'freight_report' AS table_name, 'weight_lb' AS column_name, 7 AS column_position, count(*) AS row_count, count("weight_lb") AS non_null FROM freight_report
UNION ALL SELECT 'freight_report' AS table_name, 'charge_amount' AS column_name, 8 AS column_position, count(*) AS row_count, count("charge_amount") AS non_null FROM freight_report
UNION ALL SELECT 'freight_report' AS table_name, 'accessorial_amount' AS column_name, 9 AS column_position, count(*) AS row_count, count("accessorial_amount") AS non_null FROM freight_report
UNION ALL SELECT 'express_invoice' AS table_name, 'invoice_row' AS column_name, 1 AS column_position, count(*) AS row_count, count("invoice_row") AS non_null FROM express_invoice
UNION ALL SELECT 'express_invoice' AS table_name, 'invoice_no' AS column_name, 2 AS column_position, count(*) AS row_count, count("invoice_no") AS non_null FROM express_invoice
UNION ALL SELECT 'express_invoice' AS table_name, 'invoice_date' AS column_name, 3 AS column_position, count(*) AS row_count, count("invoice_date") AS non_null FROM express_invoice
UNION ALL SELECT 'express_invoice' AS table_name, 'airbill' AS column_name, 4 AS column_position, count(*) AS row_count, count("airbill") AS non_null FROM express_invoice
UNION ALL SELECT 'express_invoice' AS table_name, 'shipper_reference' AS column_name, 5 AS column_position, count(*) AS row_count, count("shipper_reference") AS non_null FROM express_invoice
UNION ALL SELECT 'express_invoice' AS table_name, 'consignee_name' AS column_name, 6 AS column_position, count(*) AS row_count, count("consignee_name") AS non_null FROM express_invoice
UNION ALL SELECT 'express_invoice' AS table_name, 'consignee_attention' AS column_name, 7 AS column_position, count(*) AS row_count, count("consignee_attention") AS non_null FROM express_invoice
UNION ALL SELECT 'express_invoice' AS table_name, 'consignee_address_1' AS column_name, 8 AS column_position, count(*) AS row_count, count("consignee_address_1") AS non_null FROM express_invoice
UNION ALL SELECT 'express_invoice' AS table_name, 'consignee_address_2' AS column_name, 9 AS column_position, count(*) AS row_count, count("consignee_address_2") AS non_null FROM express_invoice
UNION ALL SELECT 'express_invoice' AS table_name, 'consignee_city' AS column_name, 10 AS column_position, count(*) AS row_count, count("consignee_city") AS non_null FROM express_invoice
UNION ALL SELECT 'express_invoice' AS table_name, 'consignee_state' AS column_name, 11 AS column_position, count(*) AS row_count, count("consignee_state") AS non_null FROM express_invoice
UNION ALL SELECT 'express_invoice' AS table_name, 'consignee_zip_code' AS column_name, 12 AS column_position, count(*) AS row_count, count("consignee_zip_code") AS non_null FROM express_invoice
UNION ALL SELECT 'express_invoice' AS table_name, 'consignee_country_code' AS column_name, 13 AS column_position, count(*) AS row_count, count("consignee_country_code") AS non_null FROM express_invoice
UNION ALL SELECT 'express_invoice' AS table_name, 'shipment_date' AS column_name, 14 AS column_position, count(*) AS row_count, count("shipment_date") AS non_null FROM express_invoice
UNION ALL SELECT 'express_invoice' AS table_name, 'product_code' AS column_name, 15 AS column_position, count(*) AS row_count, count("product_code") AS non_null FROM express_invoice
UNION ALL SELECT 'express_invoice' AS table_name, 'zone' AS column_name, 16 AS column_position, count(*) AS row_count, count("zone") AS non_null FROM express_invoice
UNION ALL SELECT 'express_invoice' AS table_name, 'billed_weight' AS column_name, 17 AS column_position, count(*) AS row_count, count("billed_weight") AS non_null FROM express_invoice
UNION ALL SELECT 'express_invoice' AS table_name, 'pieces' AS column_name, 18 AS column_position, count(*) AS row_count, count("pieces") AS non_null FROM express_invoice
UNION ALL SELECT 'express_invoice' AS table_name, 'dimensions' AS column_name, 19 AS column_position, count(*) AS row_count, count("dimensions") AS non_null FROM express_invoice
UNION ALL SELECT 'express_invoice' AS table_name, 'shipment_total' AS column_name, 20 AS column_position, count(*) AS row_count, count("shipment_total") AS non_null FROM express_invoice
UNION ALL SELECT 'express_invoice' AS table_name, 'base_charge_amount' AS column_name, 21 AS column_position, count(*) AS row_count, count("base_charge_amount") AS non_null FROM express_invoice
