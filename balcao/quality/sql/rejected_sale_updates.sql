SELECT
    sale_id,
    arrived_at,
    list_aggregate(list_sort(broken), 'string_agg', ',') AS broken_rules,
    list_count(broken)::INTEGER AS broken_count
FROM (
    SELECT
        *,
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
        ] AS broken
    FROM sale_versions
    WHERE arrived_at IS NOT NULL AND NOT is_valid
)
