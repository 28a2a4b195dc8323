SELECT DISTINCT customer_id, recency_days, frequency, monetary
FROM $customer_features
WHERE recency_days IS NOT NULL AND frequency IS NOT NULL AND monetary IS NOT NULL AND customer_id <> '000000000'
