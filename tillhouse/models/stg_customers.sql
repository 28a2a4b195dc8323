SELECT customer_id, customer_name, upper(trim(gender, ' ')) AS customer_gender,
       trim(city, ' ') AS customer_city, signup_date AS customer_signup_date
FROM customers_raw
