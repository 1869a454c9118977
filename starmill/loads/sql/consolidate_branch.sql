-- apart: head_office_sales
-- uses: bronze_customers as crm_cust_info, bronze_products as crm_prd_info, bronze_sales as crm_sales_details
-- uses: bronze_locations as erp_loc_a101, bronze_demographics as erp_cust_az12, sales_flat_table
SELECT source, year(order_date)::INT AS order_year, country, category, count(*) AS line_count,
    count(DISTINCT customer_id) AS customer_count, coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount
FROM (SELECT * FROM head_office_sales UNION ALL SELECT 'branch', * FROM sales_flat_table)
GROUP BY ALL
