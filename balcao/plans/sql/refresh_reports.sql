SELECT *, TIMESTAMP '2026-02-01 06:00:00' AS refreshed_at, 'OK' AS status
FROM (
    SELECT 'commercial', 'sales_kpis', count(*) FROM sales_kpis
    UNION ALL SELECT 'commercial', 'revenue_by_channel', count(*) FROM revenue_by_channel
    UNION ALL SELECT 'commercial', 'revenue_by_weekday', count(*) FROM revenue_by_weekday
    UNION ALL SELECT 'commercial', 'revenue_by_date', count(*) FROM revenue_by_date
    UNION ALL SELECT 'commercial', 'revenue_by_hour', count(*) FROM revenue_by_hour
    UNION ALL SELECT 'commercial', 'top_products', count(*) FROM top_products
    UNION ALL SELECT 'commercial', 'revenue_by_category', count(*) FROM revenue_by_category
    UNION ALL SELECT 'pricing', 'pricing_kpis', count(*) FROM pricing_kpis
    UNION ALL SELECT 'pricing', 'position_distribution', count(*) FROM position_distribution
    UNION ALL SELECT 'pricing', 'gap_by_category', count(*) FROM gap_by_category
    UNION ALL SELECT 'pricing', 'position_by_category', count(*) FROM position_by_category
    UNION ALL SELECT 'pricing', 'most_overpriced', count(*) FROM most_overpriced
    UNION ALL SELECT 'pricing', 'suspect_products', count(*) FROM suspect_products
    UNION ALL SELECT 'customer_success', 'customer_kpis', count(*) FROM customer_kpis
    UNION ALL SELECT 'customer_success', 'segment_distribution', count(*) FROM segment_distribution
    UNION ALL SELECT 'customer_success', 'revenue_by_region', count(*) FROM revenue_by_region
    UNION ALL SELECT 'customer_success', 'top_customers', count(*) FROM top_customers
    UNION ALL SELECT 'customer_success', 'customer_detail', count(*) FROM customer_detail
) AS datasets (report, dataset, row_count)
