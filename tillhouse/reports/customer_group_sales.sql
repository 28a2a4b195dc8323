SELECT ['gender_city', 'gender', 'city', 'all'][1 + grouping(customer_gender, customer_city)] AS level,
       customer_gender, customer_city, CAST(sum(gross_sales) AS DECIMAL(28, 2)) AS total_sales,
       count(DISTINCT customer_id) AS unique_customers, count(DISTINCT transaction_id) AS transactions,
       CAST(total_sales AS DOUBLE) / nullif(transactions, 0) AS avg_order_value
FROM $fact_with_attributes
GROUP BY CUBE (customer_gender, customer_city)
HAVING count(*) > 0
