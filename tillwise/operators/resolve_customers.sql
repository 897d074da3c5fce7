-- Every line with its customer key.
SELECT *, coalesce(customer_number, 'GUEST_' || invoice_number) AS customer_id FROM sell_out_lines
