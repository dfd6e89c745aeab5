"""Silver layer: deduplicated, typed and flagged products, customers, sales and quotes."""
