SELECT * FROM $daily_sales_kpi
