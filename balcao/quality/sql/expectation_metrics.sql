WITH declared (table_name, severity, rule_names) AS (
    VALUES
        ('products', 'fail', ['id_produto_preenchido', 'preco_atual_positivo']),
        ('customers', 'fail', ['id_cliente_preenchido', 'regiao_preenchida']),
        ('competitor_prices', 'fail', ['id_produto_preenchido', 'preco_positivo']),
        ('competitor_prices', 'warn', ['preco_plausivel']),
        ('sales', 'fail', [
            'id_venda_preenchido', 'data_venda_preenchida', 'id_cliente_preenchido',
            'id_produto_preenchido', 'quantidade_preenchida', 'preco_unitario_preenchido',
            'quantidade_positiva', 'preco_unitario_positivo', 'canal_venda_valido'
        ]),
        ('sales', 'warn', ['produto_cadastrado', 'venda_depois_do_cadastro'])
),
broken AS (
    SELECT load_name, table_name, rule_name, count(*) AS row_count
    FROM (SELECT *, unnest(failed || warned) AS rule_name FROM broken_rules_by_row)
    GROUP BY ALL
)
SELECT
    load_name,
    table_name,
    rule_name,
    severity,
    cleaned_rows AS checked_rows,
    coalesce(row_count, 0) AS violations
FROM (SELECT table_name, severity, unnest(rule_names) AS rule_name FROM declared)
JOIN table_verdicts USING (table_name)
LEFT JOIN broken USING (load_name, table_name, rule_name)
