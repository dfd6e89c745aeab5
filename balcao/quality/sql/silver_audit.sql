SELECT *
FROM full_audit
WHERE check_name IN (
    'products_key_unique',
    'customers_key_unique',
    'sales_key_unique',
    'competitor_prices_key_unique',
    'sales_revenue_formula',
    'sales_unregistered_rate'
)
