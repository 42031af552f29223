SELECT report, row_count, coalesce(total, 0)::DECIMAL(38, 2) AS control_total
FROM (
    SELECT 'monthly_kpis', count(*), sum(gross_revenue) FROM ({{monthly_kpis}})
    UNION ALL SELECT 'category_profit', count(*), sum(net_revenue) FROM ({{category_profit}})
    UNION ALL SELECT 'cohort_retention', count(*), sum(active_customers)::BIGINT FROM ({{cohort_retention}})
    UNION ALL SELECT 'rfm_segments', count(*), sum(avg_customer_revenue) FROM ({{rfm_segments}})
    UNION ALL SELECT 'top_returned_products', count(*), sum(refunded_amount) FROM ({{top_returned_products}})
    UNION ALL SELECT 'channel_conversion', count(*), sum(created_orders)::BIGINT FROM ({{channel_conversion}})
    UNION ALL SELECT 'lapsed_customers', count(*), sum(days_since_last_order)::BIGINT FROM ({{lapsed_customers}})
    UNION ALL SELECT 'new_vs_returning', count(*), sum(revenue) FROM ({{new_vs_returning}})
) AS written(report, row_count, total)
