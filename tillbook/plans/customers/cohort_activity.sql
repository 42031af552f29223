SELECT DISTINCT customer_id, cohort_month, date_diff('month', cohort_month, month)::INT AS month_number
FROM ({{completed_orders}}) JOIN ({{first_purchases}}) USING (customer_id)
