-- Charge lines billed more than 30 days after the transaction.
SELECT line_id, account_number, tracking_number, transaction_date, invoice_date,
       CAST(invoice_date - transaction_date AS INTEGER) AS days_late, net_amount
FROM charge_lines
WHERE invoice_date - transaction_date > 30
