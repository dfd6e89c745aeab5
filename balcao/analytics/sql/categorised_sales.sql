-- The valid sales, each with its product's category or the placeholder.
SELECT valid_sales.*, coalesce(category, 'Não cadastrado') AS category
FROM valid_sales
LEFT JOIN silver_products USING (product_id)
