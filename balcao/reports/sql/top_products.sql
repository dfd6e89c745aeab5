SELECT * EXCLUDE (category_rank) FROM sales_by_product WHERE revenue_rank <= 15
