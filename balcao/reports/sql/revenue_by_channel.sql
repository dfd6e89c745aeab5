SELECT channel, sum(revenue)::DECIMAL(18, 2) AS revenue FROM silver_sales GROUP BY channel
