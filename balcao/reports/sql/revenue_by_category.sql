SELECT category, sum(revenue)::DECIMAL(18, 2) AS revenue FROM top_products GROUP BY category
