SELECT region, sum(revenue)::DECIMAL(18, 2) AS revenue FROM customer_segments GROUP BY region
