-- uses: dim_customers
SELECT country, count(*) AS customer_count FROM dim_customers GROUP BY country
