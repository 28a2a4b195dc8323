SELECT * FROM $priced_lines WHERE quantity > 0 AND transaction_date IS NOT NULL AND customer_id <> '000000000'
