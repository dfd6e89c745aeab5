-- One row per cleaned row of each load and table, with the names of the rules that it breaks.
SELECT
    load_name,
    'products' AS table_name,
    [
        if(product_id IS NOT NULL, NULL, 'id_produto_preenchido'),
        if(current_price > 0, NULL, 'preco_atual_positivo')
    ] AS failed,
    []::VARCHAR[] AS warned
FROM (
    SELECT 'export' AS load_name, * FROM silver_products
    UNION ALL SELECT 'with_updates', * FROM reloaded_products
)
UNION ALL
SELECT
    load_name,
    'customers',
    [
        if(customer_id IS NOT NULL, NULL, 'id_cliente_preenchido'),
        if(region IS NOT NULL, NULL, 'regiao_preenchida')
    ],
    []
FROM (
    SELECT 'export' AS load_name, * FROM silver_customers
    UNION ALL SELECT 'with_updates', * FROM reloaded_customers
)
UNION ALL
SELECT
    load_name,
    'competitor_prices',
    [
        if(product_id IS NOT NULL, NULL, 'id_produto_preenchido'),
        if(competitor_price > 0, NULL, 'preco_positivo')
    ],
    [if(NOT suspect_price, NULL, 'preco_plausivel')]
FROM (
    SELECT 'export' AS load_name, * FROM silver_competitor_prices
    UNION ALL SELECT 'with_updates', * FROM reloaded_quotes
)
UNION ALL
SELECT
    load_name,
    'sales',
    [
        if(sale_id IS NOT NULL, NULL, 'id_venda_preenchido'),
        if(sold_at IS NOT NULL, NULL, 'data_venda_preenchida'),
        if(customer_id IS NOT NULL, NULL, 'id_cliente_preenchido'),
        if(product_id IS NOT NULL, NULL, 'id_produto_preenchido'),
        if(quantity IS NOT NULL, NULL, 'quantidade_preenchida'),
        if(unit_price IS NOT NULL, NULL, 'preco_unitario_preenchido'),
        if(quantity > 0, NULL, 'quantidade_positiva'),
        if(unit_price > 0, NULL, 'preco_unitario_positivo'),
        if(channel IN ('ecommerce', 'loja_fisica'), NULL, 'canal_venda_valido')
    ],
    [
        if(product_registered, NULL, 'produto_cadastrado'),
        if(NOT sold_before_listing, NULL, 'venda_depois_do_cadastro')
    ]
FROM (
    SELECT 'export' AS load_name, * FROM silver_sales
    UNION ALL SELECT 'with_updates', * FROM reloaded_sales
)
